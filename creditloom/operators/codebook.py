"""Map categories to numeric codes using lookup tables of any size.

The lookup for ``term`` has two entries, while the one for ``emp_title`` grows with the dataset and is skewed: one
title may cover a third of the loans. Each lookup's size is estimated first to choose the cheapest safe strategy:

- Tiny lookups are inlined as literals in the projection.
- The rest share a broadcast budget, and those that fit their allocation are broadcast in full.
- Larger lookups broadcast only their highest codes (the head), which match most rows under frequency encoding.
  Only the unmatched values (the tail), without the other columns, are joined to the lookup table. One join covers
  all features and is salted so that no hot key lands in a single task. The codes are then joined back once by row ID.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from creditloom.functions import sql
from creditloom.session import shuffle_partitions
from creditloom.sources.storage import materialize

INLINE_ENTRIES = 128
INLINE_BYTES = 16 << 10
BROADCAST_BYTES = 32 << 20
_BYTES_PER_ENTRY = 64
_SALTS_PER_TASK = 8
_STREAM_SALTS = 8


def code_column(feature: str) -> str:
    """Return the name of the code column that ``Codebook.attach`` adds for a feature."""
    return f"{feature}__code"


class BroadcastSubset(NamedTuple):
    """The lookup entries to broadcast: either all of them or any with a code of at least ``lowest_code``."""

    is_whole: bool
    lowest_code: float | None = None


@dataclass(frozen=True)
class Codebook:
    """Category-to-code lookups, backed by a table with one ``code`` per ``feature`` and ``category``.

    ``inline`` holds the tiny lookups, and ``heads`` holds the broadcast subset of each remaining lookup.
    """

    table: DataFrame
    inline: Mapping[str, Mapping[str, float]]
    heads: Mapping[str, BroadcastSubset]

    @classmethod
    def measure(
        cls, table: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
    ) -> "Codebook":
        """Estimate a materialized table's lookup sizes in bytes per log2 code bucket, and collect the tiny lookups."""
        bucket_stats = table.groupBy("feature", F.floor(F.log2("code"))).agg(
            F.count("*").alias("entries"),
            F.sum(F.octet_length("category") + _BYTES_PER_ENTRY).alias("size"),
            F.min("code").alias("lowest_code"),
        )
        sorted_buckets = sorted(
            bucket_stats.collect(),
            key=lambda bucket: (bucket.feature, -bucket.lowest_code),
        )
        inline, heads, broadcast_candidates = {}, {}, []
        for feature, group in groupby(
            sorted_buckets, key=lambda bucket: bucket.feature
        ):
            buckets = list(group)
            if (
                sum(bucket.entries for bucket in buckets) <= INLINE_ENTRIES
                and _select_broadcast_subset(buckets, INLINE_BYTES).is_whole
            ):
                inline[feature] = {}
            else:
                broadcast_candidates.append(
                    (sum(bucket.size for bucket in buckets), feature, buckets)
                )
        # Split the budget evenly, smallest lookup first, so that unused bytes carry over to the larger lookups.
        for i, (size, feature, buckets) in enumerate(sorted(broadcast_candidates)):
            quota = broadcast_bytes // (len(broadcast_candidates) - i)
            heads[feature], broadcast_bytes = _select_broadcast_subset(
                buckets, quota
            ), broadcast_bytes - min(size, quota)
        # Spark scans map literals linearly, so put the most frequent categories first.
        for entry in sorted(
            table.filter(sql.is_in("feature", inline)).collect(),
            key=lambda e: (-e.code, e.category),
        ):
            inline[entry.feature][entry.category] = entry.code
        return cls(table, inline, heads)

    def restricted_to(self, features: Sequence[str]) -> "Codebook":
        """Return a copy of the codebook with its table filtered to ``features``."""
        return replace(self, table=self.table.filter(sql.is_in("feature", features)))

    def codes_of(self, categories: Mapping[str, str | None]) -> dict[str, float | None]:
        """Look up the code for one category per feature, returning None for unknown categories."""
        codes = {
            name: self.inline.get(name, {}).get(category)
            for name, category in categories.items()
        }
        predicates = [
            f"(feature = {sql.literal(name)} AND category = {sql.literal(category)})"
            for name, category in categories.items()
            if name in self.heads
        ]
        if predicates:
            codes.update(
                self.table.filter(" OR ".join(predicates))
                .select("feature", "code")
                .collect()
            )
        return codes

    def attach(self, df: DataFrame, features: Sequence[str], row_id: str) -> DataFrame:
        """Add each feature's ``code_column``, which is null for null or unknown categories.

        ``row_id`` must be a non-null column, and rows that share an ID must have the same feature values.
        """
        join_features = [feature for feature in features if feature in self.heads]
        tail_features = [
            feature for feature in join_features if not self.heads[feature].is_whole
        ]
        texts = (
            df.select(*map(sql.quoted, [row_id, *tail_features]))
            if tail_features
            else None
        )
        df = self._with_heads(df, join_features)
        if tail_features and df.isStreaming:
            df = self._with_tails_in_stream(df, tail_features, row_id)
        elif tail_features:
            code_exprs = {
                code_column(f): F.coalesce(
                    sql.quoted(code_column(f)), F.col("tail_codes")[f]
                )
                for f in tail_features
            }
            joined = df.join(
                self._tail_codes(texts, tail_features, row_id), row_id, "left"
            )
            df = joined.withColumns(code_exprs).drop("tail_codes")
        inline_exprs = [
            f"{sql.lookup(self.inline.get(feature, {}), sql.quoted(feature))} AS {sql.quoted(code_column(feature))}"
            for feature in features
            if feature not in join_features
        ]
        return df.selectExpr("*", *inline_exprs)

    def _with_heads(self, df: DataFrame, features: Sequence[str]) -> DataFrame:
        for feature in features:
            entries = self._entries(feature)
            head = self.heads[feature]
            if not head.is_whole:
                entries = entries.filter(
                    f"{sql.quoted(code_column(feature))} >= {sql.literal(head.lowest_code)}"
                )
            df = df.join(F.broadcast(entries), feature, "left")
        return df

    def _tail_codes(
        self, texts: DataFrame, features: Sequence[str], row_id: str
    ) -> DataFrame:
        """Return a feature-to-code map, ``tail_codes``, for each row with known categories that were not broadcast."""
        unmatched_exprs = {
            f: f"IF({sql.quoted(code_column(f))} IS NULL, {sql.quoted(f)}, NULL)"
            for f in features
        }
        map_args = ", ".join(
            f"{sql.literal(feature)}, {expr}"
            for feature, expr in unmatched_exprs.items()
        )
        salt = f"pmod(xxhash64({row_id}), {_SALTS_PER_TASK * shuffle_partitions(texts.sparkSession)}) AS salt"
        melted = self._with_heads(texts, features).selectExpr(
            row_id, salt, f"explode(map({map_args})) AS (feature, category)"
        )
        unmatched = materialize(melted.filter("category IS NOT NULL"))
        join_keys = ["feature", "category"]
        # Replicate each entry only for the salts it occurs with, to avoid fanning out rare categories.
        salted_lookup = (
            unmatched.select(*join_keys, "salt")
            .distinct()
            .join(self.table.select(*join_keys, "code"), join_keys)
        )
        codes = F.map_from_entries(F.collect_set(F.struct("feature", "code"))).alias(
            "tail_codes"
        )
        return materialize(
            unmatched.join(salted_lookup, [*join_keys, "salt"])
            .groupBy(row_id)
            .agg(codes)
        )

    def _with_tails_in_stream(
        self, df: DataFrame, features: Sequence[str], row_id: str
    ) -> DataFrame:
        """Add tail codes by replicating every lookup entry across a few salts, avoiding a stateful stream self-join.

        Rows that need no lookup get an effectively unique salt, which matches nothing and spreads out hot keys.
        """
        for feature in features:
            category_col = sql.quoted(feature)
            code_col = sql.quoted(code_column(feature))
            num_salts = f"IF({category_col} IS NOT NULL AND {code_col} IS NULL, {_STREAM_SALTS}, {2**62})"
            salted_lookup = self._entries(feature).selectExpr(
                category_col,
                f"{code_col} AS tail_code",
                f"explode(sequence(0L, {_STREAM_SALTS - 1})) AS lookup_salt",
            )
            df = (
                df.selectExpr(
                    "*", f"pmod(xxhash64({row_id}), {num_salts}) AS lookup_salt"
                )
                .join(salted_lookup, [feature, "lookup_salt"], "left")
                .withColumn(code_column(feature), F.coalesce(code_col, "tail_code"))
                .drop("lookup_salt", "tail_code")
            )
        return df

    def _entries(self, feature: str) -> DataFrame:
        return self.table.filter(f"feature = {sql.literal(feature)}").selectExpr(
            f"category AS {sql.quoted(feature)}",
            f"code AS {sql.quoted(code_column(feature))}",
        )


def _select_broadcast_subset(buckets: Sequence[Row], max_bytes: int) -> BroadcastSubset:
    """Select as many of a lookup's buckets as fit in ``max_bytes``, in descending code order."""
    total_bytes, lowest_code = 0, None
    for bucket in buckets:
        total_bytes += bucket.size
        if total_bytes > max_bytes:
            return BroadcastSubset(False, lowest_code)
        lowest_code = bucket.lowest_code
    return BroadcastSubset(True)
