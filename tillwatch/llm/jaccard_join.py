"""Exact Jaccard self-join on word shingles, using prefix filtering under multiple global orderings.

Two similar sets share a prefix token under every global ordering (Rong et al., 2013). The
rarest-first ordering generates candidate pairs, the other orderings prune them, and only pairs
that pass every prefix filter have their sets fetched and compared.

Words are split on ASCII whitespace, with A to Z case-folded. A text shorter than the shingle size
forms a single shingle; a null or blank text has an empty set and matches nothing. Shingles are
compared by 64-bit hashes. Null and duplicate ids are handled as in `documents.deduplicate_by_id`,
and an empty table gives empty results.
"""

import itertools
import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm import shingles
from tillwatch.llm.support import documents
from tillwatch.llm.support.components import connected_components
from tillwatch.llm.support.skew import prepare_for_skew_join
from tillwatch.llm.support.workspace import Workspace, persist_result
from tillwatch.operators.joins import narrow_to

_POSTINGS_PER_SALT = 1024
# Pivoting stops paying off once few pairs remain per posting, or random pivots leave this fraction unresolved.
_PAIRS_PER_POSTING_THRESHOLD = 16
_STALL_RATIO = 0.9


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their sets of `words`-word shingles have a Jaccard similarity of at least `threshold`."""

    words: int = 5
    threshold: float = 0.8
    orders: int = 3

    def __post_init__(self):
        if self.words < 1 or self.orders < 2 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Need at least one word, two orders, and a threshold above 0 and up to 1"
            )

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def is_reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether sets with these sizes and overlap meet the threshold, using integer arithmetic."""
        return (
            overlap.cast("long") * self.ratio.denominator
            >= (size + other_size - overlap) * self.ratio.numerator
        )

    def may_link(self, left: Column, right: Column) -> Column:
        """Positional filter: check whether two postings can match, assuming their token is the first shared one."""
        return self.is_reached(
            F.least(left["rest"], right["rest"]), left["size"], right["size"]
        )


class _JaccardJoin:
    """Self-join over a corpus's materialised shingle sets. Documents with identical sets share one representative."""

    def __init__(
        self, docs: DataFrame, similarity: SimilarityConfig, workspace: Workspace
    ):
        self.similarity = similarity
        self.workspace = workspace
        texts = documents.select_texts(docs)
        self.sets = workspace.store(
            shingles.describe(
                texts, similarity.words, similarity.ratio, similarity.orders
            )
        )
        signatures = self.sets.select("doc_id", "signature").dropna()
        representatives = signatures.groupBy("signature").agg(
            F.min("doc_id").alias("representative")
        )
        duplicates = signatures.join(
            prepare_for_skew_join(representatives), "signature"
        ).filter("doc_id > representative")
        self.copies = workspace.store(duplicates.drop("signature"))

    def members(self) -> DataFrame:
        all_docs = self.sets.select("doc_id", F.col("size").alias("n_shingles")).join(
            self.copies, "doc_id", "left"
        )
        return all_docs.withColumn(
            "representative", F.coalesce("representative", "doc_id")
        )

    def postings(self) -> DataFrame:
        """Return a `token` and `entry` per rarest-first prefix token; `rest` counts that token and all later ones."""
        tokens = self.sets.join(self.copies, "doc_id", "anti").select(
            "doc_id",
            "size",
            F.size("prefix_0").alias("length"),
            F.posexplode("prefix_0").alias("place", "token"),
        )
        ratio = self.similarity.ratio
        min_overlap = F.expr(
            f"(size * {ratio.numerator} + {ratio.denominator - 1}) div {ratio.denominator}"
        )
        n_remaining = min_overlap + F.col("length") - 1 - F.col("place")
        return tokens.select(
            "token",
            F.struct("size", "doc_id", n_remaining.alias("rest")).alias("entry"),
        )

    def _with_both(self, pairs: DataFrame, *columns: str) -> DataFrame:
        """Join in both documents' `columns` as `one` and `other`, pruning most unpaired documents before the shuffle."""
        joined = pairs = self.workspace.store(pairs)
        for side in ("one", "other"):
            values = self.sets.select(
                F.col("doc_id").alias(f"{side}_id"), F.struct(*columns).alias(side)
            )
            joined = joined.join(narrow_to(values, pairs, f"{side}_id"), f"{side}_id")
        return joined

    def verify(self, candidates: DataFrame) -> DataFrame:
        """Verify candidate pairs of entries `one` and `other`, returning the matches with their `jaccard` similarity."""
        pairs = candidates.filter(
            self.similarity.may_link(F.col("one"), F.col("other"))
        )
        id_cols = ("one.doc_id", "other.doc_id")
        pairs = pairs.select(
            F.least(*id_cols).alias("one_id"), F.greatest(*id_cols).alias("other_id")
        ).distinct()
        prefix_cols = [f"prefix_{i}" for i in range(1, self.similarity.orders)]
        prefix_filter = " AND ".join(
            f"arrays_overlap(one.{prefix}, other.{prefix})" for prefix in prefix_cols
        )
        pairs = (
            self._with_both(pairs, *prefix_cols)
            .filter(prefix_filter)
            .select("one_id", "other_id")
        )
        overlap = F.size(F.array_intersect("one.shared", "other.shared"))
        sizes = F.col("one.size"), F.col("other.size")
        matches = self._with_both(pairs, "shared", "size").filter(
            self.similarity.is_reached(overlap, *sizes)
        )
        return matches.select(
            "one_id", "other_id", (overlap / (sum(sizes) - overlap)).alias("jaccard")
        )

    def remaining_candidates(self, postings: DataFrame) -> DataFrame:
        """Pair all `undecided` postings that share a token but are in different components, smaller set first.

        Postings in a token's largest component are never joined to each other, and long posting lists are salted.
        """
        entry = F.col("entry")
        n_salts = F.ceil(F.col("postings") / _POSTINGS_PER_SALT)
        all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
        smaller = postings.filter(self.similarity.may_link(entry, entry)).select(
            "token", "is_main", all_salts.alias("salt"), entry.alias("one"), "component"
        )
        larger = postings.select(
            "token",
            F.explode(F.array_distinct(F.array(F.lit(False), ~F.col("is_main")))).alias(
                "is_main"
            ),
            F.pmod(F.xxhash64("entry.doc_id"), n_salts).alias("salt"),
            entry.alias("other"),
            F.col("component").alias("other_component"),
        )
        return smaller.join(larger, ["token", "is_main", "salt"]).filter(
            "one < other AND component != other_component"
        )

    def undecided(self, postings: DataFrame, iteration: int = 0) -> DataFrame:
        """Return the postings of tokens that could still merge two components, with per-token statistics.

        Adds the token's `postings` count, `is_main` (whether the posting is in the token's largest
        component) and its `pivot`. The first pivot has the largest fraction of its set left to match.
        Later pivots are sampled from the smallest components, so they reach any cluster not yet merged.
        """
        entry = F.col("entry")
        priority = (
            F.xxhash64(entry["doc_id"], F.lit(iteration))
            if iteration
            else entry["rest"] / entry["size"]
        )
        is_eligible = self.similarity.may_link(entry, entry).alias("can_lead")
        pivot_key = F.struct(
            is_eligible, priority, F.bitwise_not(entry["doc_id"]), "entry", "component"
        )
        groups = postings.groupBy("token", "component").agg(
            F.count("*").alias("members"), F.max(pivot_key).alias("pivot")
        )
        token_stats = groups.groupBy("token").agg(
            F.sum("members").alias("postings"),
            F.max(F.struct("members", "component")).alias("main"),
            F.max(F.struct("pivot.can_lead", -F.col("members"), "pivot"))[
                "pivot"
            ].alias("pivot"),
        )
        # The smaller set in a matching pair must have the token early enough to match a set of its own size.
        token_stats = token_stats.filter("main.members < postings AND pivot.can_lead")
        enriched = postings.join(prepare_for_skew_join(token_stats), "token").select(
            *("token", "entry", "component", "postings"),
            (F.col("component") == F.col("main.component")).alias("is_main"),
            F.struct("pivot.entry", "pivot.component").alias("pivot"),
        )
        return self.workspace.store(enriched)

    def components(self) -> DataFrame:
        """Return `doc_id` and `component_id` for all representatives except the smallest id in each component."""
        postings = self.undecided(
            self.postings().withColumn("component", F.col("entry.doc_id"))
        )
        labels = self.copies.limit(0)
        prev_n_pairs = math.inf
        for iteration in itertools.count():
            count, n_pairs = postings.agg(
                F.count("*"), F.sum(F.when(~F.col("is_main"), F.col("postings")))
            ).first()
            is_last = (
                not count
                or n_pairs <= _PAIRS_PER_POSTING_THRESHOLD * count
                or n_pairs > _STALL_RATIO * prev_n_pairs
            )
            pivot_pairs = postings.filter("component != pivot.component").select(
                "entry", "pivot.entry"
            )
            edges = self.verify(
                self.remaining_candidates(postings)
                if is_last
                else pivot_pairs.toDF("one", "other")
            )
            labels = connected_components(
                labels.union(edges.drop("jaccard")), self.workspace
            )
            if is_last:
                return labels
            non_pivots = postings.filter("entry != pivot.entry").join(
                labels, F.expr("entry.doc_id = doc_id"), "left"
            )
            component = F.coalesce("component_id", "entry.doc_id").alias("component")
            postings = self.undecided(
                non_pivots.select("token", "entry", component), iteration + 1
            )
            prev_n_pairs = n_pairs if iteration else math.inf


def similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct shingle sets, and a mapping from documents to representatives.

    The pairs have `one_id` < `other_id` and `jaccard`; the mapping has `doc_id`, `n_shingles` and
    `representative`. The number of pairs is quadratic in the size of a near-duplicate cluster. If
    only the clusters are needed, `find_components` avoids enumerating the pairs.
    """
    with Workspace(docs.sparkSession, "jaccard") as workspace:
        join = _JaccardJoin(docs, similarity, workspace)
        postings = join.undecided(
            join.postings().withColumn("component", F.col("entry.doc_id"))
        )
        return persist_result(
            join.verify(join.remaining_candidates(postings)), "links"
        ), persist_result(join.members(), "members")


def find_components(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component.

    While many pairs are unresolved, each prefix token's documents are compared with a single pivot,
    which connects a large near-duplicate cluster with about one comparison per member. All pairs
    that are still unconnected are then filtered and verified, so the components are exact.
    """
    with Workspace(docs.sparkSession, "jaccard") as workspace:
        join = _JaccardJoin(docs, similarity, workspace)
        labelled = join.members().join(
            join.components().toDF("representative", "smallest"),
            "representative",
            "left",
        )
        component = F.coalesce("smallest", "representative").alias("component_id")
        return persist_result(
            labelled.select("doc_id", "n_shingles", component), "components"
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep only the document with the smallest id in each component, preserving all columns."""
    duplicate_ids = (
        find_components(docs, similarity)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    return documents.exclude_ids(docs, persist_result(duplicate_ids, "near-copies"))
