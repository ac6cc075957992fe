import random
import re
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hivegauge.llm import queries, queries_sql
from hivegauge.llm.near_dedup import (
    NearDedupConfig,
    drop_near_duplicates,
    group_near_duplicates,
    join_pair_texts,
)
from hivegauge.llm.shingles import exact_shingles, half_keys, hash_shingles
from hivegauge.persistence.workspace import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_row_counts,
    preserves_colliding_columns,
    generate_text,
    table,
)
from tests.support import assert_same_rows, data_dir, run_sql


def get_shingles(text, shingle_size):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0d]+", lowercased)
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def cluster_by_brute_force(rows, shingle_size):
    shingle_sets = [(doc_id, get_shingles(text, shingle_size)) for doc_id, text in rows]
    component = {doc_id: doc_id for doc_id, _ in shingle_sets}
    for (id_a, set_a), (id_b, set_b) in combinations(shingle_sets, 2):
        if (
            set_a
            and None not in (id_a, id_b)
            and 100 * len(set_a & set_b) >= 80 * len(set_a | set_b)
        ):
            low, high = sorted([component[id_a], component[id_b]])
            component = {
                doc_id: low if label == high else label
                for doc_id, label in component.items()
            }
    return Counter(
        (i, len(shingles), component[i], component[i] == i)
        for i, shingles in shingle_sets
    )


def make_numbered_words(start, end, prefix="w"):
    return " ".join(f"{prefix}{i}" for i in range(start, end))


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(["red", "blue"])
    return " ".join(words)


@given(
    st.lists(st.text("aAbÉé \n\x0b\x1c\xa0", max_size=30), min_size=1),
    st.integers(1, 5),
)
def test_hashed_and_exact_shingle_counts_match(texts, shingle_size):
    expected_counts = [len(get_shingles(text, shingle_size)) for text in texts]
    assert hash_shingles(pa.array(texts), shingle_size)[1].tolist() == expected_counts
    assert [
        len(exact_shingles(text.encode(), shingle_size)) for text in texts
    ] == expected_counts


def test_half_key_collision_rate_follows_jaccard_similarity():
    texts = [
        make_numbered_words(start, start + 90, f"p{pair}-")
        for pair in range(400)
        for start in (0, 10)
    ]
    keys = half_keys(*hash_shingles(pa.array(texts), 1), 36, 3)
    collisions = keys[::2] == keys[1::2]
    assert collisions.mean() == pytest.approx(0.8**3, abs=0.02)
    assert (collisions[:, :18].any(axis=1) & collisions[:, 18:].any(axis=1)).all()
    assert NearDedupConfig().miss_probability(0.8) < 1e-5


def test_clusters_match_brute_force_near_threshold_and_on_edge_cases(spark, any_scale):
    rng = random.Random(1)
    passage = generate_text(0, 70)
    texts = [
        apply_random_edits(generate_text(1, 100), rng.randint(0, 5), rng)
        for _ in range(80)
    ]
    texts += [
        apply_random_edits(generate_text(2 + i // 6, 60), rng.randint(1, 2), rng)
        for i in range(60)
    ]
    texts += [f"{passage} {generate_text(100 + i, 4 + i)}" for i in range(30)]
    texts += [make_numbered_words(8 * i, 8 * i + 100, "chain") for i in range(12)]
    texts += [
        make_numbered_words(0, 104),
        make_numbered_words(0, 84),
        make_numbered_words(21, 104),
    ]
    texts += [generate_text(3, 50)] * 30 + [
        "Few Words",
        "few\twords",
        "É",
        "é",
        *EDGE_CASE_TEXTS * 2,
    ]
    texts += [
        generate_text(4, 40_000),
        apply_random_edits(generate_text(4, 40_000), 300, rng),
    ]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts, -3),
        (0, texts[3]),
        (1, "same id, other text"),
        (None, generate_text(3, 50)),
    ]
    assert collect_row_counts(
        group_near_duplicates(table(spark, rows))
    ) == cluster_by_brute_force(rows, 5)


@pytest.mark.parametrize(
    "ends", [("member", "partner"), ("partner", "member")], ids="-".join
)
def test_pair_join_spreads_skewed_key_across_partitions(spark, any_scale, ends):
    texts_df = spark.range(4000).selectExpr(
        "id AS member", "id AS doc_id", "string(id) AS text"
    )
    pairs_df = materialize(spark.range(4000).selectExpr("0L", "id").toDF(*ends))
    rows = (
        join_pair_texts(pairs_df, texts_df)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert sorted(row[ends[1]] for row in rows) == list(range(4000))
    assert all((int(r.text), int(r.other_text)) == (r.member, r.partner) for r in rows)
    assert max(Counter(row.task for row in rows).values()) < 1400


def test_keeps_one_row_per_cluster(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    rows = [
        (2, text),
        (1, text + " more"),
        (3, other_text),
        (3, other_text),
        (4, None),
        (None, text),
    ]
    result = drop_near_duplicates(table(spark, rows)).collect()
    assert Counter(row[:2] for row in result) == Counter(
        [rows[1], rows[2], rows[4], rows[5]]
    )
    assert preserves_colliding_columns(result)


def test_handles_empty_input(spark):
    assert drop_near_duplicates(table(spark, [])).count() == 0


def test_matches_reference_sql_on_sample_documents(spark):
    input_dir = data_dir("sf0.01")
    expected = run_sql(queries_sql.NEAR_DUPLICATE_GROUPS, input_dir)
    assert_same_rows(
        queries.near_duplicate_groups(spark, input_dir).toArrow(), expected
    )
