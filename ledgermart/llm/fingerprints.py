"""FracMinHash text sketches (Irber et al., 2022). Everything runs in the JVM.

A sketch is the sorted array of all shingle hashes in the lowest ``fraction`` of the hash range. Sketch size scales
with the text, so the sampled hashes of a passage of at least ``width`` words appear in the sketch of any text
that contains it.

A text with ``n`` distinct shingles has no hash in that range with probability (1 - ``fraction``) ** ``n``: by default
45% at 10 words, 12% at 20 words and 0.2% at 50. Its sketch then falls back to its minimum hash, which a long text
does not retain, so its estimated containment in that text is 0 even if it is fully contained. ``fraction=1`` is
exact for texts of at least ``width`` words.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    coalesce,
    col,
    concat,
    conv,
    explode,
    get,
    greatest,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
)

from ledgermart.llm.expressions import unique_column_name, let, null_to_empty

_MAX_HASH = (1 << 63) - 1


@dataclass(frozen=True)
class ScaledSketch:
    """Builds and compares sketches that sample a ``fraction`` of the lowercased ``width``-word shingles."""

    fraction: float = 0.125
    width: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.fraction <= 1 or self.width < 1:
            raise ValueError(
                "the fraction must be above 0 and at most 1, and the width at least 1"
            )

    @property
    def threshold(self) -> int:
        return min(int(self.fraction * _MAX_HASH), _MAX_HASH)

    def of(self, text: Column | str) -> Column:
        """Compute the sketch of a full text, tokenized on ASCII whitespace.

        A text shorter than ``width`` words forms one shingle. If no hash is within the threshold, the minimum
        hash is kept so short texts remain distinguishable. The sketch is empty only if the text is null or has no words.
        """

        def hash_shingles(word_hashes: Column) -> Column:
            def hash_shingle(start: Column) -> Column:
                return shiftrightunsigned(
                    xxhash64(*(get(word_hashes, start + i) for i in range(self.width))),
                    1,
                )

            starts = sequence(lit(0), greatest(size(word_hashes) - self.width, lit(0)))
            return when(
                size(word_hashes) > 0, transform(starts, hash_shingle)
            ).otherwise(array())

        words = regexp_extract_all(lower(null_to_empty(text)), lit(r"\S+"), 0)
        return self._retained(
            let(transform(words, lambda word: xxhash64(word)), hash_shingles)
        )

    def merge(self, *sketches: Column | str) -> Column:
        """Return the union of ``sketches``. Sketches built with a larger fraction are downsampled to this one."""
        return self._retained(concat(*sketches))

    def merge_groups(
        self, rows: DataFrame, keys: Sequence[str], sketch_col: str
    ) -> DataFrame:
        """Merge sketches by group, returning one row of ``keys`` and ``sketch_col`` per hash within the threshold.

        The result is exploded because a large group's sketch, unlike a single text's, may not fit in one task.
        """
        hash_col = unique_column_name(rows, "hash")
        exploded_df = rows.select(*keys, explode(sketch_col).alias(hash_col)).filter(
            col(hash_col) <= self.threshold
        )
        return exploded_df.distinct().withColumnRenamed(hash_col, sketch_col)

    def containment(self, query: Column | str, reference: Column | str) -> Column:
        """Estimate the fraction of ``query`` shingles that occur in ``reference``, regardless of their relative sizes.

        An empty sketch is considered contained only in another empty sketch.
        """
        overlap_ratio = try_divide(size(array_intersect(query, reference)), size(query))
        return coalesce(overlap_ratio, (size(reference) == 0).cast("double"))

    def resemblance(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity of two texts from their sketches. Return 1 if both are empty."""
        intersection_size = size(array_intersect(left, right))
        return coalesce(
            try_divide(intersection_size, size(self.merge(left, right))), lit(1.0)
        )

    def _retained(self, hashes: Column) -> Column:
        def filter_by_threshold(values: Column) -> Column:
            limit = greatest(array_min(values), lit(self.threshold))
            return let(
                limit,
                lambda max_hash: F.filter(values, lambda value: value <= max_hash),
            )

        return sort_array(array_distinct(let(hashes, filter_by_threshold)))


def sketch_to_hex(sketch: Column) -> Column:
    """Serialize a sketch as a string of 16 hexadecimal digits per hash."""
    return lower(
        array_join(transform(sketch, lambda value: lpad(F.hex(value), 16, "0")), "")
    )


def sketch_from_hex(fingerprint: Column) -> Column:
    """Deserialize a sketch encoded by ``sketch_to_hex``."""
    hex_hashes = regexp_extract_all(fingerprint, lit(".{16}"), 0)
    return transform(hex_hashes, lambda value: conv(value, 16, 10).cast("long"))
