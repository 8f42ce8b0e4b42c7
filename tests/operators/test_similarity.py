import random
import re
import string
from fractions import Fraction

import pytest

from reelscore.operators import set_similarity
from reelscore.operators.edit_distance import _signatures, edit_distance_join
from reelscore.operators.set_similarity import candidate_pairs, set_similarity_join
from tests.brute_force import edit_distance
from tests.support import assert_same_rows, get_executed_plan, make_df

LETTERS = "ab é😀"


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    for _ in range(num_edits):
        position = rng.randint(0, len(text))
        text = (
            text[:position]
            + rng.choice(["", *LETTERS])
            + text[position + rng.randint(0, 1) :]
        )
    return text


@pytest.mark.parametrize("max_edits", [1, 2, 3, 5])
def test_edit_distance_join_matches_brute_force_across_lengths(spark, max_edits):
    rng = random.Random(max_edits)
    targets = {
        "".join(rng.choices(LETTERS, k=length))
        for length in [*range(24), 47, 48, 49, 130] * 2
    }
    probes = {
        apply_random_edits(text, rng.randint(0, 3), rng)
        for text in sorted(targets)
        for _ in range(6)
    }
    distances = (
        (p, t, edit_distance(p, t))
        for p in probes
        for t in targets
        if abs(len(p) - len(t)) <= max_edits
    )
    matches_df = edit_distance_join(
        make_df(spark, "p string", zip(probes)),
        make_df(spark, "t string", zip(targets)),
        max_edits,
    )
    assert_same_rows(matches_df, [row for row in distances if row[2] <= max_edits])


@pytest.mark.parametrize("length", [18, 19, 26])
def test_edit_distance_join_matches_two_edits_at_all_positions(spark, length):
    def generate_single_edits(text: str) -> set[str]:
        positions = range(len(text) + 1)
        return {
            text[:i] + inserted + text[i + num_deleted :]
            for i in positions
            for inserted, num_deleted in (("😀", 0), ("😀", 1), ("", 1))
        }

    target = string.ascii_lowercase[:length]
    probes = {
        edited_twice
        for edited_once in generate_single_edits(target)
        for edited_twice in generate_single_edits(edited_once)
    }
    matches_df = edit_distance_join(
        make_df(spark, "p string", zip([*probes, None])),
        make_df(spark, "t string", zip([target, None])),
        2,
    )
    assert_same_rows(
        matches_df, [(probe, target, edit_distance(probe, target)) for probe in probes]
    )


@pytest.mark.parametrize("length", [24, 48, 2000])
def test_signature_count_is_bounded_for_long_strings(spark, length):
    text_df = make_df(
        spark, "id bigint, signature bigint, text string", [(1, 0, "x" * length)]
    )
    assert _signatures(text_df, 2, 0).count() == 6
    assert _signatures(text_df, 2, 2).count() < 300


def test_edit_distance_join_finds_all_matches_with_long_common_prefix(spark):
    episodes_df = spark.range(10_000).selectExpr(
        "format_string('the return of the long episode %04d', id) AS text", "id"
    )
    probes_df = episodes_df.selectExpr("concat(substr(text, 2, 33), 'x')").distinct()
    matches_df = edit_distance_join(probes_df, episodes_df.select("text"), 2)
    assert_same_rows(matches_df.groupBy("probe").count().drop("probe"), [(10,)] * 1000)


def test_edit_distance_join_finds_all_matches_with_skewed_signature(spark):
    episodes_df = spark.range(100_000).selectExpr(
        "format_string('episode %05d', id) AS text", "id"
    )
    probes_df = (
        episodes_df.filter("id % 5 = 0")
        .selectExpr("overlay(overlay(text, 'x', 9), 'x', 12)")
        .distinct()
    )
    matches_df = edit_distance_join(probes_df, episodes_df.select("text"), 2)
    assert_same_rows(
        matches_df.groupBy("probe").count().drop("probe").distinct(), [(100,)]
    )
    assert matches_df.count() == 100 * probes_df.count()


def test_signatures_are_not_broadcast_even_for_small_inputs(spark):
    texts_df = spark.range(50).selectExpr("md5(string(id))")
    matches_df = edit_distance_join(texts_df, texts_df, 2)
    assert len(matches_df.collect()) == 50
    assert set(
        re.findall(r"(\w+Join) \[signature#", get_executed_plan(matches_df))
    ) == {"SortMergeJoin"}


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 5), Fraction(1, 2), Fraction(4, 5), Fraction(1)]
)
def test_set_similarity_join_matches_brute_force_across_set_sizes(spark, threshold):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(60)]
    left_sets = {
        frozenset(rng.sample(vocabulary, size)) for size in [*range(20), 30, 45] * 3
    }
    right_sets = {
        frozenset(
            sorted(left_set)[rng.randint(0, 3) :]
            + rng.sample(vocabulary, rng.randint(0, 3))
        )
        for left_set in sorted(left_sets, key=sorted)
        for _ in range(12)
    }
    expected = [
        (sorted(a), sorted(b), len(a & b) / len(a | b))
        for a in left_sets
        for b in right_sets
        if a and Fraction(len(a & b), len(a | b)) >= threshold
    ]
    left_df, right_df = (
        make_df(spark, "s array<string>", zip([None, *map(sorted, side)]))
        for side in (left_sets, right_sets)
    )
    assert_same_rows(set_similarity_join(left_df, right_df, threshold), expected)


def test_large_dissimilar_sets_produce_few_candidate_pairs(spark, monkeypatch):
    rng = random.Random(6)
    sides = [
        [sorted(rng.sample(range(2000), 14)) for _ in range(5000)] for _ in range(2)
    ]
    candidate_dfs = []
    monkeypatch.setattr(
        set_similarity,
        "candidate_pairs",
        lambda *args: candidate_dfs.append(candidate_pairs(*args)) or candidate_dfs[0],
    )
    assert set_similarity_join(
        *(make_df(spark, "s array<int>", zip(side)) for side in sides), Fraction(4, 5)
    ).isEmpty()
    assert candidate_dfs[0].count() < 5000
