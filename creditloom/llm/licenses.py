"""License notice detection: MinHash LSH over sliding windows, verified by exact shingle containment.

Templates are split into passages of p shingles, where p is a power of two up to 16. Texts are split into windows of 2p
shingles with stride p, so any occurrence of a passage falls entirely within one window. If the window contains a
fraction c of the passage's shingles, their Jaccard similarity is at least c / (3 - c), which sets the number of bands.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.errors import InvalidSettingError
from creditloom.llm.arrays import lengths_to_offsets, mix64, span_indices
from creditloom.llm.license_notices import CATEGORIES, COMMON_TEMPLATES, Template
from creditloom.llm.tasks import Batches, cache_per_worker, slice_batches, select_texts
from creditloom.llm.words import minhash_signatures, split_alphanumeric_words, shingles

_MAX_PASSAGE_LENGTH = 16
_WINDOW_BATCH_SIZE = 4096
_CATALOGUE_BYTES = 4 << 20
_MATCH_TYPE = pa.struct(
    {
        "license": pa.string(),
        "category": pa.string(),
        "containment": pa.float64(),
        "word": pa.int32(),
    }
)
_SCHEMA = "doc_id bigint, matches array<struct<license: string, category: string, containment: double, word: int>>"


@dataclass(frozen=True)
class BandingConfig:
    """LSH settings. ``containment`` is the minimum fraction of a template's shingles that a matching text contains.

    Each band has ``rows`` MinHash values. The number of bands is chosen so that a contiguous occurrence of a
    template at exactly that threshold is retrieved with probability ``recall``.
    """

    shingle_words: int = 3
    containment: float = 0.8
    rows: int = 2
    recall: float = 0.9999

    def __post_init__(self) -> None:
        if not (
            0 < self.containment <= 1
            and 0 < self.recall < 1
            and min(self.rows, self.shingle_words) > 0
        ):
            raise InvalidSettingError(
                "containment and recall lie between 0 and 1; rows and words are positive"
            )

    @property
    def bands(self) -> int:
        """The number of bands needed to reach the target recall."""
        similarity = self.containment / (3 - self.containment)
        return math.ceil(
            math.log1p(-self.recall) / math.log1p(-(similarity**self.rows))
        )

    def keys(
        self, values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Compute one LSH key per band for each window of ``values``."""
        signatures = minhash_signatures(
            values[span_indices(starts, lengths)],
            lengths_to_offsets(lengths),
            self.bands * self.rows,
        )
        keys = mix64(np.arange(self.bands, dtype=np.uint64))
        for row in range(self.rows):
            keys = mix64(keys + signatures[:, row :: self.rows])
        return keys


class TemplateIndex:
    """An LSH index of template passages, with one table of band keys per passage length."""

    def __init__(self, templates: Sequence[Template], banding: BandingConfig) -> None:
        self._templates = templates
        self._banding = banding
        words = split_alphanumeric_words(
            pa.array([template.text for template in templates], pa.string())
        )
        hashes, offsets = shingles(words, banding.shingle_words)
        self._sets = [np.unique(row) for row in np.split(hashes, offsets[1:-1])]
        self._all = pa.array(np.unique(hashes))
        passages_by_length: dict[int, list[tuple[int, int]]] = {}
        for template_id in np.flatnonzero(np.diff(offsets)):
            first, end = offsets[template_id : template_id + 2].tolist()
            length = min(1 << (end - first).bit_length() - 1, _MAX_PASSAGE_LENGTH)
            for start in range(first, end, length):
                passages_by_length.setdefault(length, []).append(
                    (template_id, min(start, end - length))
                )
        self._tables = {}
        for length, passages in passages_by_length.items():
            template_ids, starts = np.array(passages).T
            keys = banding.keys(hashes, starts, np.full(len(passages), length)).ravel()
            self._tables[length] = (
                np.sort(keys),
                template_ids[np.argsort(keys) // banding.bands],
            )

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the license matches for each text."""
        hashes, offsets = shingles(
            split_alphanumeric_words(texts), self._banding.shingle_words
        )
        is_candidate = self._retrieve(hashes, offsets)
        matches = [[] for _ in texts]
        for row in np.flatnonzero(is_candidate.any(axis=1)):
            matches[row] = self._verify(
                hashes[offsets[row] : offsets[row + 1]],
                np.flatnonzero(is_candidate[row]),
            )
        return pa.array(matches, pa.list_(_MATCH_TYPE))

    def _retrieve(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a text-by-template mask that is true where any window shares a band key with a template passage."""
        is_candidate = np.zeros((len(offsets) - 1, len(self._templates)), bool)
        # Skip hashing windows that contain no template shingle, since they cannot share a MinHash value.
        positions = np.flatnonzero(
            pc.is_in(hashes, self._all).to_numpy(zero_copy_only=False)
        )
        hit_text_ids = np.searchsorted(offsets, positions, "right") - 1
        for length, (index_keys, template_ids) in self._tables.items():
            aligned_starts = positions - (positions - offsets[hit_text_ids]) % length
            all_starts = np.union1d(
                aligned_starts,
                np.maximum(aligned_starts - length, offsets[hit_text_ids]),
            )
            for starts in np.split(
                all_starts,
                range(_WINDOW_BATCH_SIZE, len(all_starts), _WINDOW_BATCH_SIZE),
            ):
                text_ids = np.searchsorted(offsets, starts, "right") - 1
                keys = self._banding.keys(
                    hashes,
                    starts,
                    np.minimum(offsets[text_ids + 1] - starts, 2 * length),
                ).ravel()
                first = np.searchsorted(index_keys, keys)
                end = np.searchsorted(index_keys, keys, "right")
                colliding_text_ids = np.repeat(
                    np.repeat(text_ids, self._banding.bands), end - first
                )
                is_candidate[
                    colliding_text_ids, template_ids[span_indices(first, end - first)]
                ] = True
        return is_candidate

    def _verify(self, hashes: np.ndarray, template_ids: np.ndarray) -> list[tuple]:
        """Return the best match per license, dropping those whose shingles are all covered by a better match."""
        verified = []
        for template_id in template_ids:
            common, _, positions = np.intersect1d(
                self._sets[template_id], hashes, return_indices=True
            )
            containment = len(common) / len(self._sets[template_id])
            if containment >= self._banding.containment:
                verified.append(
                    (
                        -len(common),
                        -containment,
                        self._templates[template_id],
                        set(positions.tolist()),
                    )
                )
        matches, covered_sets = {}, []
        for _, containment, (name, category, _), positions in sorted(verified):
            if not any(positions <= covered for covered in covered_sets):
                covered_sets.append(positions)
                matches.setdefault(name, (name, category, -containment, min(positions)))
        return sorted(matches.values())


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = COMMON_TEMPLATES,
    banding: BandingConfig = BandingConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``licenses``, the strictest ``category`` (or "none") and ``matches`` for each row.

    Each match reports the exact ``containment`` of the template's shingles in the full text, and ``word``, the
    zero-based word offset of the first matching shingle. Words are lowercased alphanumeric runs. The template
    catalogue (at most 4 MB) is broadcast, so no shuffle is needed.

    Null or empty texts have no matches. Rows are scanned independently, even with null or duplicate ids. A template
    shorter than one shingle only matches a text consisting of exactly the same words.
    """
    if sum(len(template.text) for template in templates) > _CATALOGUE_BYTES:
        raise InvalidSettingError(
            "the templates are too long for one catalogue; scan for them in parts"
        )
    if not {template.category for template in templates} <= set(CATEGORIES):
        raise InvalidSettingError(
            f"the category of a template is one of {', '.join(CATEGORIES)}"
        )
    get_index = cache_per_worker(
        docs.sparkSession,
        [*map(tuple, templates)],
        lambda rows: TemplateIndex([Template(*row) for row in rows], banding),
    )

    def scan_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "matches": get_index().scan(batch["text"])}
            )

    categories = F.array_intersect(
        F.lit(list(reversed(CATEGORIES))), "matches.category"
    )
    strictest_category = F.coalesce(F.get(categories, 0), F.lit("none")).alias(
        "category"
    )
    scanned = select_texts(docs).mapInArrow(scan_batches, _SCHEMA)
    return scanned.select(
        "doc_id",
        F.col("matches.license").alias("licenses"),
        strictest_category,
        "matches",
    )
