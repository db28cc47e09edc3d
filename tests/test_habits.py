"""Questions solved together, also by users who solved more than one block of questions."""

from collections import Counter
from itertools import combinations

from practicelab.operators import habits


def test_pairs_of_users_who_solved_many_are_counted_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(habits, "BLOCK", 7)
    solved = {1: range(60), 2: range(0, 60, 3), 3: [5], 4: [5, 9]}
    rows = [(u, q) for u, questions in solved.items() for q in questions]
    got = habits.solved_together(spark.createDataFrame(rows, "userId long, questionId long")).collect()
    expected = Counter(pair for questions in solved.values() for pair in combinations(questions, 2))
    assert len(got) == len(expected) and {(r.a, r.b): r.both for r in got} == expected


def test_only_the_most_similar_leave_a_block(spark, monkeypatch):
    monkeypatch.setattr(habits, "BLOCK", 20)
    solved = {u: {q for q in range(60) if (q * 7 + u * 5) % 11 < 4 or u == 0} for u in range(25)}
    rows = spark.createDataFrame([(u, q) for u, own in solved.items() for q in own], "userId long, questionId long")
    assert habits.solved_together(rows, 2).count() <= 60 * 2 * 3  # two for each question from each of three blocks
    got = habits.related_questions(rows, spark.range(60).selectExpr("id", "0 isDelete"), 2).collect()
    solvers = {q: {u for u, own in solved.items() if q in own} for q in range(60)}
    expected = set()
    for a in range(60):
        liked = sorted((-len(solvers[a] & solvers[b]) / len(solvers[a] | solvers[b]), b) for b in range(60) if a != b and solvers[a] & solvers[b])
        expected |= {(a, b, n + 1, len(solvers[a] & solvers[b]), -s) for n, (s, b) in enumerate(liked[:2])}
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)
