"""Near-duplicate detection using MinHash LSH with tensored banding.

Standard banding computes new minhashes for every hash table. Tensoring (Christiani, "Fast
locality-sensitive hashing frameworks for approximate near neighbor search", 2019) computes two
collections of ``m`` half-keys and uses each of the ``m * m`` pairs as a table's key. By default,
108 minhashes cover 324 tables of six rows, which would otherwise require 1,944.

Buckets are never expanded into all of their pairs:

1. Texts with identical shingle sets are deduplicated to one representative.
2. Each text is verified against one candidate: the most central text it shares a bucket with.
   This connects most of a near-duplicate cluster, regardless of its size.
3. Buckets that still span multiple components are resolved exactly. Prefix filtering (Xiao et al.,
   "Efficient similarity joins for near duplicate detection", 2008) generates the candidate pairs
   that could still link two components, and those are verified too.
"""

import hashlib
from dataclasses import dataclass
from fractions import Fraction
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hivegauge.llm.arrays import lengths_to_offsets, build_list_array
from hivegauge.llm.rows import KEY_COLUMNS, annotate_rows, content_key, text_or_empty
from hivegauge.llm.shingles import exact_shingles, half_keys, hash_shingles
from hivegauge.llm.tasks import map_texts
from hivegauge.operators.components import find_connected_components
from hivegauge.operators.skew import (
    find_hot_keys,
    lookup_join,
    salted_join,
    shuffle_partitions,
)
from hivegauge.persistence.workspace import materialize

# Approximate size of a pair with both texts attached, relative to an id-only row.
_PAIR_COST = 256


@dataclass(frozen=True)
class NearDedupConfig:
    """Texts are linked if the Jaccard similarity of their shingle sets is at least ``threshold``.

    Each of the two half-key collections has ``half_keys`` keys of ``half_rows`` minhashes.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    half_keys: int = 18
    half_rows: int = 3

    def __post_init__(self) -> None:
        counts = self.shingle_words, self.half_keys, self.half_rows
        if not 0 < self.threshold <= 1 or min(counts) < 1:
            raise ValueError(
                "The threshold must be in (0, 1], and the counts at least 1"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so that pairs exactly at the threshold are linked."""
        return Fraction(self.threshold).limit_denominator(10_000).as_integer_ratio()

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two sets share no bucket (5e-6 at 0.8 with the defaults)."""
        return 1 - (1 - (1 - similarity**self.half_rows) ** self.half_keys) ** 2


def group_near_duplicates(
    docs: DataFrame, config: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest ``doc_id`` in the connected component, and that document is
    kept. Links are verified against the exact word shingle sets.

    Null, empty and blank texts have no shingles and are never linked. Long texts are not truncated.
    Rows that share a ``doc_id`` are treated as one document and get the same component. A row with
    a null id is never linked and is kept, with a null component. Other columns are ignored, and
    empty input returns no rows.
    """
    return _assign_components(docs, config).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, config: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return the kept rows with all their columns, deduplicated by non-null ``doc_id``."""
    kept = _assign_components(docs, config).filter(
        F.col("kept") & F.col("doc_id").isNotNull()
    )
    kept_keys = kept.groupBy("doc_id").agg(
        F.min(F.struct(*KEY_COLUMNS)).alias("key"), F.count("*").alias("n")
    )
    nested = docs.select("doc_id", "text", F.struct("*").alias("original"))
    rows = annotate_rows(
        nested,
        _row_key(),
        materialize(kept_keys.select("key.*", "n")),
        {"n": F.col("n")},
    )
    unique_rows = rows.filter((F.col("n") == 1) | F.col("doc_id").isNull())
    deduplicated_rows = rows.filter(F.col("n") > 1).dropDuplicates(["doc_id"])
    return unique_rows.unionByName(deduplicated_rows).select("original.*")


def _row_key() -> list[Column]:
    return content_key(F.col("doc_id").cast("long"), text_or_empty())


def _assign_components(docs: DataFrame, config: NearDedupConfig) -> DataFrame:
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty(), *_row_key())
    signatures = materialize(_compute_signatures(texts, config))
    is_eligible = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    # From here on, texts are keyed by their "member" hash. A collision only adds a pair to verify.
    representative = F.min(
        F.struct("doc_id", F.col(KEY_COLUMNS[0]).alias("member"), "halves")
    )
    distinct_sets = (
        signatures.filter(is_eligible)
        .groupBy("digest")
        .agg(representative.alias("first"))
    )
    distinct_sets = materialize(distinct_sets.select("digest", "first.*"))

    members = materialize(_filter_shared_half_keys(distinct_sets, config))
    texts = texts.select(F.col(KEY_COLUMNS[0]).alias("member"), "doc_id", "text")
    member_keys = members.select("member", "doc_id")
    texts = materialize(
        lookup_join(
            texts, member_keys, member_keys.columns, ["text"], "inner"
        ).distinct()
    )

    roots = find_connected_components(
        _verify_pairs(_pair_with_centres(members), texts, config)
    )
    candidates = _find_cross_component_candidates(_with_component(members, roots)).join(
        texts, "member"
    )
    new_edges = _verify_pairs(
        _generate_prefix_pairs(materialize(candidates), config), texts, config
    )
    roots = find_connected_components(roots.unionByName(new_edges))

    digest_components = materialize(
        _with_component(distinct_sets, roots).select("digest", "component")
    )
    rows = lookup_join(
        signatures.drop("halves"), digest_components, ["digest"], KEY_COLUMNS
    )
    component = F.coalesce(F.when(is_eligible, F.col("component")), "doc_id")
    return rows.withColumns(
        {"component_id": component, "kept": component.eqNullSafe(rows.doc_id)}
    )


def _compute_signatures(texts: DataFrame, config: NearDedupConfig) -> DataFrame:
    """Compute each row's shingle count, shingle set digest and half-keys for both collections."""
    n_keys = 2 * config.half_keys

    def compute_batch_signatures(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes, sizes = hash_shingles(batch["text"], config.shingle_words)
        shingle_sets = np.split(hashes, lengths_to_offsets(sizes)[1:-1])
        keys = half_keys(hashes, sizes, n_keys, config.half_rows)
        return pa.record_batch(
            {name: batch[name] for name in ("doc_id", *KEY_COLUMNS)}
            | {
                "n_shingles": sizes,
                "digest": [
                    hashlib.sha256(shingles).digest()[:16] for shingles in shingle_sets
                ],
                "halves": build_list_array(keys.ravel(), np.full(len(sizes), n_keys)),
            }
        )

    schema_prefix = "".join(
        f"{name} long, " for name in ("doc_id", *KEY_COLUMNS, "n_shingles")
    )
    return map_texts(
        texts,
        compute_batch_signatures,
        schema_prefix + "digest binary, halves array<long>",
    )


def _filter_groups(
    rows: DataFrame, key: str, having: Column, **aggregates: Column
) -> DataFrame:
    """Return rows whose group satisfies ``having``, with the group's ``count`` and aggregates."""
    agg_exprs = [
        expr.alias(name) for name, expr in {"count": F.count("*"), **aggregates}.items()
    ]
    groups = materialize(rows.groupBy(key).agg(*agg_exprs).filter(having))
    n_rows = groups.agg(F.sum("count")).first()[0] or 0
    hot_keys = find_hot_keys(rows, [key], n_rows, groups)
    return salted_join(rows, groups, hot_keys, ["member"], "inner")


def _filter_shared_half_keys(
    signatures: DataFrame, config: NearDedupConfig
) -> DataFrame:
    """Return the texts that have shared half-keys in both collections.

    Unshared keys cannot produce a bucket collision, so they are dropped. A text's centrality
    increases with the number of texts that share its half-keys.
    """
    halves = signatures.select("member", F.posexplode("halves").alias("number", "half"))
    halves = halves.select(
        "member", "half", (F.col("number") < config.half_keys).alias("is_left")
    )
    is_left = F.col("is_left")
    tie_break = F.pmod("member", F.lit(1 << 20))
    shared_keys = (
        _filter_groups(halves, "half", F.col("count") > 1)
        .groupBy("member")
        .agg(
            F.collect_list(F.when(is_left, F.col("half"))).alias("left"),
            F.collect_list(F.when(~is_left, F.col("half"))).alias("right"),
            (F.sum("count") * (1 << 20) + tie_break).alias("centrality"),
        )
        .filter((F.size("left") > 0) & (F.size("right") > 0))
    )
    return shared_keys.join(signatures.select("member", "doc_id"), "member")


def _assign_lsh_buckets(members: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode each text into one row per LSH bucket, one for each left/right half-key pair."""
    left_keys = members.withColumn("left", F.explode("left"))
    key_pairs = left_keys.withColumn("right", F.explode("right"))
    return key_pairs.select(
        "member", F.xxhash64("left", "right").alias("bucket"), *extra_columns
    )


def _pair_with_centres(members: DataFrame) -> DataFrame:
    """Pair each text with the most central text in any of its buckets, excluding self-pairs."""
    bucketed = _filter_groups(
        _assign_lsh_buckets(members, "centrality"),
        "bucket",
        F.col("count") > 1,
        centre=F.max_by("member", "centrality"),
        highest=F.max("centrality"),
    )
    pairs = bucketed.groupBy("member").agg(
        F.max_by("centre", "highest").alias("partner")
    )
    return pairs.filter(F.col("member") != F.col("partner"))


def _with_component(rows: DataFrame, roots: DataFrame) -> DataFrame:
    joined = rows.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component", F.coalesce("root", "doc_id")).drop("root")


def _find_cross_component_candidates(members: DataFrame) -> DataFrame:
    """Return the texts that share a bucket with a text from another component."""
    spans_components = F.min("component") < F.max("component")
    bucketed = _filter_groups(
        _assign_lsh_buckets(members, "component"),
        "bucket",
        F.col("mixed"),
        mixed=spans_components,
    )
    return bucketed.select("member", "component").distinct()


def _generate_prefix_pairs(texts: DataFrame, config: NearDedupConfig) -> DataFrame:
    """Use prefix filtering to generate a superset of the matching pairs across components.

    Only shingles that occur in multiple components can contribute to the overlap. These are sorted
    per text, rarest first. At the first shingle that a matching pair shares, both texts must have
    enough shingles remaining (``left``) to reach the threshold.
    """
    numerator, denominator = config.ratio

    def shingle_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingles = build_list_array(*hash_shingles(batch["text"], config.shingle_words))
        shingles = shingles.cast(pa.list_(pa.int64()), safe=False)
        return batch.drop_columns("text").append_column("shingles", shingles)

    def can_reach_threshold(remaining: str, size: str, other_size: str) -> Column:
        return (
            F.col(remaining) * (denominator + numerator)
            >= (F.col(size) + F.col(other_size)) * numerator
        )

    texts = texts.select("member", "component", "text")
    shingle_sets = map_texts(
        texts, shingle_batch, "member long, component long, shingles array<long>"
    )
    size = F.size("shingles").cast("long").alias("size")
    shingles = shingle_sets.select(
        "member", "component", size, F.explode("shingles").alias("shingle")
    )
    spans_components = F.min("component") < F.max("component")
    sorted_shingles = (
        _filter_groups(shingles, "shingle", F.col("mixed"), mixed=spans_components)
        .groupBy("member", "component", "size")
        .agg(F.sort_array(F.collect_list(F.struct("count", "shingle"))).alias("listed"))
        .withColumn("n_listed", F.size("listed").cast("long"))
    )
    remaining = (F.col("n_listed") - F.col("pos")).alias("left")
    prefixes = materialize(
        sorted_shingles.select(
            "member", "component", "size", "n_listed", F.posexplode("listed")
        )
        .select("member", "component", "size", "col.shingle", remaining)
        .filter(F.col("left") * denominator >= F.col("size") * numerator)
    )

    # Require one text outside the shingle's main component, to avoid self-joining a large one.
    aggregates = {
        "main": F.mode("component", deterministic=True),
        "smallest": F.min("size"),
    }
    candidates = _filter_groups(prefixes, "shingle", F.col("count") > 1, **aggregates)
    candidates = materialize(
        candidates.filter(can_reach_threshold("left", "size", "smallest"))
    )
    minority_candidates = candidates.filter("component != main").select(
        "shingle", F.struct("*").alias("a")
    )
    all_candidates = candidates.select("shingle", F.struct("*").alias("b"))
    hot_keys = find_hot_keys(candidates, ["shingle"])
    return (
        salted_join(
            all_candidates, minority_candidates, hot_keys, ["b.member"], "inner"
        )
        .filter("b.component = b.main OR b.component < a.component")
        .filter(
            can_reach_threshold("a.left", "a.size", "b.size")
            & can_reach_threshold("b.left", "a.size", "b.size")
        )
        .select("a.member", F.col("b.member").alias("partner"))
        .distinct()
    )


def join_pair_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Join materialized (``member``, ``partner``) pairs to the ids and texts of both sides.

    Either join key can be skewed: the centre of a large cluster is the partner of all its texts,
    and a text just outside the cluster is paired with each of them.
    """
    n_pairs = pairs.count()
    n_tasks = shuffle_partitions(pairs.sparkSession)
    hot_partners, hot_members = (
        find_hot_keys(pairs, [join_key], n_pairs, row_cost=_PAIR_COST)
        for join_key in ("partner", "member")
    )
    partner_texts = texts.toDF("partner", "other_id", "other_text")
    joined = salted_join(
        pairs, partner_texts, hot_partners, ["member"], "inner", n_tasks
    )
    return salted_join(joined, texts, hot_members, ["partner"], "inner", n_tasks)


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, config: NearDedupConfig
) -> DataFrame:
    """Return an edge for each pair whose exact Jaccard similarity meets the threshold.

    ``node`` is the larger ``doc_id`` and ``root`` is the smaller one.
    """
    numerator, denominator = config.ratio

    def verify_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        get_shingles = lru_cache(maxsize=4)(
            lambda text: exact_shingles(text, config.shingle_words)
        )
        is_match = []
        for text_pair in zip(
            batch["text"].to_pylist(), batch["other_text"].to_pylist()
        ):
            left, right = map(get_shingles, text_pair)
            overlap = len(left & right)
            is_match.append(
                overlap * denominator >= (len(left) + len(right) - overlap) * numerator
            )
        return batch.select(["node", "root"]).filter(pa.array(is_match))

    text_pairs = join_pair_texts(materialize(pairs), texts).filter(
        F.col("doc_id") != F.col("other_id")
    )
    id_columns = "doc_id", "other_id"
    edge_columns = F.greatest(*id_columns).alias("node"), F.least(*id_columns).alias(
        "root"
    )
    text_columns = [F.col(name).cast("binary") for name in ("text", "other_text")]
    return map_texts(
        text_pairs.select(*edge_columns, *text_columns),
        verify_batch,
        "node long, root long",
    )
