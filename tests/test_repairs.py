"""Suggested tracking codes against the edit distance to every stem."""

import itertools

import numpy as np

from giftscope.functions.codes import LABELLED_DIMENSIONS
from giftscope.plans import repairs
from giftscope.schemas import TABLES

KEYS = [["edu", "gen"], ["web", "wab"], ["em", "ex"], ["19", "20"], ["spr", "sum"], ["nw", "ww"], ["vid", "vdd"]]


def plain_suggestions(text, stems):
    """Stems with the fewest edits to any part of the text, if 0 or 1, by the whole table of distances."""
    found = {}
    for stem in stems:
        row = list(range(len(stem) + 1))
        best = row[-1]
        for letter in text:
            above, row = row, [0]
            for k, wanted in enumerate(stem):
                row.append(min(above[k] + (letter != wanted), above[k + 1] + 1, row[k] + 1))
            best = min(best, row[-1])
        found[stem] = best
    least = min(found.values())
    return {s for s, n in found.items() if n == least} if least <= 1 else set()


def test_suggestions_equal_the_edit_distance_to_all_stems():
    rng, repair = np.random.default_rng(10), repairs.CodeRepair(KEYS)
    stems = ["".join(s) for s in itertools.product(*KEYS)]
    some = 0
    for _ in range(250):
        text = str(rng.choice(stems)) + "01"
        for _ in range(int(rng.integers(0, 3))):
            k = int(rng.integers(0, len(text)))
            text = text[:k] + str(rng.choice(["", "w", "e", "1", "é"])) + text[k + int(rng.integers(0, 2)) :]
        text = str(rng.choice(["", "x", "https://a.org/?c="])) + text + str(rng.choice(["", "&b=1"]))
        expected = plain_suggestions(text, stems)
        assert repair.suggestions(text)[1] == expected, text
        some += bool(expected)
    assert some > 150


def test_short_texts_and_missing_dimensions():
    assert repairs.CodeRepair(KEYS).suggestions("edu") == (1, set())
    assert repairs.CodeRepair([*KEYS[:6], []]).suggestions("eduwebem19sprnwvid") == (0, set())


def test_codes_of_a_few_submissions(spark, tmp_path):
    stem = "eduwebem19sprnwvid"
    codes = [f"{stem}01", f"{stem}01 ", None, "", "  ", f"{stem.upper()}011", f"{stem}011", "eduwebem19sprnwvi", "nothing", f"see {stem}?", "edu"]
    submissions = [(i, 1, 1, None, None, None, code, None) for i, code in enumerate(codes)]
    dictionary = [(d, k.upper() if d == "program" else k, None) for d, keys in zip(LABELLED_DIMENSIONS, KEYS) for k in keys[:1]]
    rows = {"form_submissions": [*submissions, submissions[5]], "code_dictionary": [*dictionary, dictionary[0], ("program", "ed", None), ("other", "edu", None)]}
    for name, table in rows.items():
        spark.createDataFrame(table, TABLES[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    got = sorted(map(tuple, repairs.code_repair_suggestions(spark, str(tmp_path)).collect()))
    assert got == [("eduwebem19sprnwvi", stem, 1, 1), (f"{stem}011", stem, 0, 2), (f"see {stem}?", stem, 0, 1)]


def test_whole_table(spark, odd_dir):
    rows = repairs.code_repair_suggestions(spark, odd_dir).collect()
    assert rows and all(len(r.suggestion) == 18 and r.edits in (0, 1) for r in rows)
    assert len({(r.source_code, r.suggestion) for r in rows}) == len(rows)
