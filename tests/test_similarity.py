"""Nearly equal sets and copied solutions against the comparison of all pairs."""

import random
from itertools import combinations

import pytest

from practicelab.operators import similarity as S


@pytest.mark.parametrize("num, den", [(4, 5), (1, 2), (1, 1)])
def test_similar_sets_equal_all_pairs(spark, num, den):
    draw, sets = random.Random(num), []
    for k in range(60):  # families around a common core, in two groups
        core = draw.sample(range(40), draw.randrange(1, 12))
        sets += [(3 * k + j, f"g{k % 2}", sorted({str(x) for x in core if draw.random() < 0.9} | {str(draw.randrange(40))})) for j in range(3)]
    got = {(r.setA, r.setB): r.similarity for r in S.similar_sets(spark.createDataFrame(sets, "setId long, group string, elements array<string>"), num, den).collect()}
    want = {}
    for (a, g, x), (b, h, y) in combinations(sets, 2):
        both, either = len({*x} & {*y}), len({*x} | {*y})
        if g == h and both * den >= either * num:
            want[a, b] = both / either
    assert got == want and want


def test_copied_solutions_of_a_popular_question(spark):
    # Made-up solutions: copies with other spacing, order or one line more, by several users.
    lines, draw = [f"line {i};" for i in range(12)], random.Random(2)
    rows = []
    for k in range(120):
        own = lines[: 5 + k % 8] + ([f"own {k}"] if k % 3 else [])
        draw.shuffle(own)
        rows.append((k, k % 50, 1 if k % 10 else 2, "go" if k % 7 else "java", "\n".join(f"  {x}\t\r" for x in own)))
    rows += [(200, 1, 1, "go", ""), (201, 2, 1, "go", " \n\t\n"), (202, 3, 1, "go", None), (203, 4, 1, None, "a"), (204, 5, 1, None, "a")]
    got = S.copied_solutions(spark.createDataFrame(rows, "id long, userId long, questionId long, language string, code string")).collect()
    want = set()
    for a, b in combinations(rows, 2):
        x, y = ({s for line in (r[4] or "").split("\n") if (s := line.strip(" \t\r"))} for r in (a, b))
        if x and y and a[1] != b[1] and a[2:4] == b[2:4] and a[3] and 5 * len(x & y) >= 4 * len(x | y):
            want.add((a[0], b[0], a[2], len(x & y) / len(x | y)))
    assert sorted(map(tuple, got)) == sorted(want) and len(want) > 100


def test_no_sets_give_no_pairs(spark):
    assert S.copied_solutions(spark.createDataFrame([], "id long, userId long, questionId long, language string, code string")).count() == 0


def test_long_elements_are_indexed_by_their_hash(spark, monkeypatch):
    written, write = {}, S.write_table
    monkeypatch.setattr(S, "write_table", lambda df, path: (written.update({path.rsplit("/", 1)[1]: dict(df.dtypes)}), write(df, path))[1])
    sets = [(1, "g", ["x" * 5000, "y"]), (2, "g", ["x" * 5000, "y"]), (3, "h", ["x" * 5000, "y"])]
    rows = S.similar_sets(spark.createDataFrame(sets, "setId long, group string, elements array<string>")).collect()
    assert [tuple(r) for r in rows] == [(1, 2, 1.0)] and written["index"]["element"] == "bigint"
