import random
import re
from collections import Counter
from importlib.resources import files

from canopy.llm import licence_lookup
from canopy.llm.licence_texts import BSD_3, ISC, KNOWN, MIT
from tests.llm.texts import documents


def test_texts_match_in_any_spelling_and_only_as_a_whole(spark):
    known = licence_lookup.known_licences(spark)
    texts = [
        "The MIT Licence (MIT)\n\nCopyright (c) 2019 Somebody <a@b.example>\n\n" + MIT.upper().replace("SUBLICENSE", "sub-license"),
        ISC.replace("\n", "\r\n   "), MIT + " and more", None, "", "Copyright (c) 2020 A\n", "words\n  * licensed under the Apache licence, v2.0 *\nwords",
        "licensed under CC BY-NC 4.0", "Unlicensed under CC BY 4.0.", "Released under the MIT License.\n" * 3, "word " * 100_000,
    ]
    found = {tuple(r) for r in licence_lookup.find_licences(documents(spark, texts), known).collect()}
    assert found == {(0, "MIT", True, 0), (1, "ISC", True, 0), (6, "Apache-2.0", False, 1), (7, "CC-BY-NC-4.0", True, 1), (9, "MIT", False, 3)}
    assert licence_lookup.find_licences(documents(spark, texts).limit(0), known).count() == 0


def test_full_texts_and_a_copyright_statement_in_the_same_line(spark):
    names = ["Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "MPL-2.0", "CC0-1.0"]
    full = [files("canopy.llm").joinpath("licences", f"{n}.txt").read_text(encoding="utf-8") for n in names]
    one_line = " ".join(MIT.split())
    texts = full + [" ".join(t.split()) for t in full] + [
        f"Copyright (c) 2020 A {one_line}", f"MIT License Copyright (c) 2020 A, B and C. {one_line}",
        "Copyright 2001 A. All rights reserved.\n" + BSD_3.format("1. ", "2. ", "3. "), "© 2020 A. Licensed under CC BY 4.0.",
        f"Copyright (c) 2020 {', '.join(f'Made-up Owner {i}' for i in range(900))} {one_line}",
    ]
    found = licence_lookup.find_licences(documents(spark, texts), licence_lookup.known_licences(spark)).where("whole").collect()
    assert sorted((r.doc_id, r.licence) for r in found) == list(enumerate([*names, *names, "MIT", "MIT", "BSD-3-Clause", "CC-BY-4.0", "MIT"]))


def plain_lines(text):
    """Canonical lines of a text whose copyright lines hold nothing else."""
    out = []
    for line in text.lower().split("\n"):
        if not re.match(r"\W*copyright .*\d{4}", line):
            line = re.sub(r"[\W_]+", "", line.replace("&", "and"))
            for old, new in licence_lookup.SPELLINGS:
                line = line.replace(old, new)
            out.append(line)
    return out


def test_lookups_equal_a_comparison_with_every_licence(spark):
    rng = random.Random(15)
    known = [(name, text) for name, text in KNOWN if len(text) < 2500 and "opyright (" not in text and "©" not in text]
    texts = []
    for _ in range(150):
        text = rng.choice(known)[1]
        if rng.random() < 0.5:  # other signs and breaks between the words
            text = "".join(w + rng.choice([" "] * 9 + ["\n", "  ", ", ", " - "]) for w in text.split())
        text = rng.choice([str, str.upper, str.title])(text).replace("License", rng.choice(["License", "Licence"]))
        for extra in rng.choices(["Copyright 2020 Made-up Owner", "", "another line", rng.choice(known)[1]], k=rng.randrange(3)):
            text = rng.choice([f"{extra}\n{text}", f"{text}\n{extra}"])
        texts.append(text if rng.random() < 0.9 else text[:-9])
    forms = {}
    for name, text in known:
        forms.setdefault("".join(plain_lines(text)), set()).add(name)
    want = set()
    for i, text in enumerate(texts):
        lines = plain_lines(text)
        whole, single = forms.get("".join(lines), set()), Counter(n for x in lines for n in forms.get(x, ()))
        want |= {(i, name, name in whole, single[name]) for name in whole | set(single)}
    assert len(known) > 5 and len({w[2] for w in want}) == 2
    table = spark.createDataFrame(known, "licence string, text string")
    assert {tuple(r) for r in licence_lookup.find_licences(documents(spark, texts), table).collect()} == want
