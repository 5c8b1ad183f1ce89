"""Extract a page's main text using maximum subsequence segmentation (Pasternack and Roth, 2009)."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from ledgermart.llm.batches import map_text_batches, prepare_workers, iter_text_slices
from ledgermart.llm.html_blocks import Block, parse_blocks

# Penalty per nat of a tag's negative log-probability. For scale, a word with content probability 1 scores 1.
TAG_PENALTY = 2.0
_MIN_WEIGHT = 0.001
# Smoothing pseudo-count: the prior has the weight of this many labelled tokens.
_PRIOR_TOKENS = 20
_LONG_BLOCK_WORDS = 12
_MARKED = "marked"
_OUTSIDE = "outside"
_UNMARKED = "unmarked"
_ANY_BOUNDARY = (_UNMARKED, "boundary", "any")
# All other tags share one weight, which bounds the model size.
_WEIGHTED_TAGS = frozenset(
    "a article b blockquote br div doubtful em furniture h1 h2 h3 i img li main p section span strong table td tr "
    "ul".split()
)

# A token type: (page zone, "word" or tag position, word category or tag name).
Token = tuple[str, str, str]


@dataclass(frozen=True)
class TokenWeights:
    """Probability that each token type belongs to the main text, estimated from labelled pages."""

    shares: Mapping[Token, float] = field(default_factory=dict)

    @classmethod
    def from_counts(cls, counts: Mapping[Token, tuple[int, int]]) -> TokenWeights:
        """Build weights from (main text, total) counts, smoothing rare boundary tags toward their pooled estimate."""
        boundaries = [
            count for token, count in counts.items() if token[:2] == _ANY_BOUNDARY[:2]
        ]
        pooled = cls(
            {
                _ANY_BOUNDARY: cls()._smoothed(
                    _ANY_BOUNDARY, *map(sum, zip((0, 0), *boundaries))
                )
            }
        )
        return cls(
            {
                **pooled.shares,
                **{
                    token: pooled._smoothed(token, *count)
                    for token, count in counts.items()
                },
            }
        )

    def score(self, token: Token) -> float:
        """Return the token's score: positive for a word, negative for a tag."""
        prob = self._share(token)
        return (
            max(prob, _MIN_WEIGHT)
            if token[1] == "word"
            else min(TAG_PENALTY * math.log(prob), -_MIN_WEIGHT)
        )

    def main_text(self, page: str | None) -> str:
        blocks = parse_blocks(page or "")
        groups = _tokenize_blocks(blocks, _assign_zones(blocks))
        region = find_max_subarray(
            sum(count * self.score(token) for token, count in group) for group in groups
        )
        # Each block has two scores: one for its leading tags, then one for its content.
        return "\n".join(
            block.text for block in blocks[region.start // 2 : region.stop // 2]
        )

    def _share(self, token: Token) -> float:
        return (
            self.shares.get(token)
            or self.shares.get((*token[:2], _ANY_BOUNDARY[2]))
            or _prior_probability(token)
        )

    def _smoothed(self, token: Token, n_content: int, n_total: int) -> float:
        return (n_content + _PRIOR_TOKENS * self._share(token)) / (
            n_total + _PRIOR_TOKENS
        )


def extract_main_text(
    pages: DataFrame, weights: TokenWeights, html: str = "html", text: str = "text"
) -> DataFrame:
    """Add or replace the ``text`` column with each page's main text. Requires no shuffle.

    The main text is the highest-scoring contiguous sequence of blocks (see ``parse_blocks``), joined by newlines.
    Ties go to the first sequence. The result is empty if the page is null or no sequence has a positive score.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(map(weights.main_text, batch.to_pylist()), pa.string())

    prepare_workers(pages.sparkSession)
    return pages.withColumn(text, map_text_batches(extract_batch, "string", col(html)))


def fit_token_weights(
    pages: DataFrame, html: str = "html", main_text: str | None = None
) -> TokenWeights:
    """Fit token weights on all labelled pages. Each task emits only aggregated counts per token type.

    The ``main_text`` column holds the labels: the blocks to extract, one per line. If it is null or not given,
    the page's ``article`` or ``main`` landmark is used instead. Pages with neither label nor landmark are skipped.
    Pages with a landmark are also counted without it, to fit the weights for pages that have none.
    """

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        content, total = Counter(), Counter()
        for batch in batches:
            for batch_slice in iter_text_slices(batch[0]):
                for page, label in zip(*batch[batch_slice].to_pydict().values()):
                    for token, count, is_content in _labelled_tokens(page or "", label):
                        content[token] += count * is_content
                        total[token] += count
        if total:
            yield pa.record_batch(
                dict(
                    token=list(total),
                    inside=list(content.values()),
                    total=list(total.values()),
                )
            )

    prepare_workers(pages.sparkSession)
    label = col(main_text) if main_text else lit(None)
    labelled = pages.select(
        col(html).cast("string").alias("html"), label.cast("string").alias("label")
    )
    counts = (
        labelled.mapInArrow(
            count_tokens, "token array<string>, inside long, total long"
        )
        .groupBy("token")
        .sum()
    )
    return TokenWeights.from_counts(
        {tuple(token): (content, total) for token, content, total in counts.collect()}
    )


def find_max_subarray(scores: Iterable[float]) -> range:
    """Return the range of the first maximum-sum subarray (Kadane's algorithm), empty if no score is positive."""
    best_range = range(0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for position, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = position, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_range = range(start, position + 1)
            best_sum = running_sum
    return best_range


def _prior_probability(token: Token) -> float:
    zone, kind, subtype = token
    if zone != _UNMARKED:
        return 0.99 if zone == _MARKED else 0.01
    if kind == "word":
        return 0.3 if subtype == "link" else 0.9
    return 0.3 if kind == "boundary" or subtype == "a" else 0.95


def _assign_zones(blocks: Sequence[Block]) -> list[str]:
    """Assign each block a zone relative to the main landmark. Small, competing articles are treated as teasers."""
    article_words = Counter()
    for block in blocks:
        article_words[block.element.article] += block.words
    total_words = article_words.total()
    del article_words[None]
    largest = max(article_words, key=article_words.get, default=None)
    has_outside_h1 = any(
        block.element.name == "h1" and not block.element.article for block in blocks
    )
    if largest and (
        (len(article_words) == 1 and not has_outside_h1)
        or 3 * article_words[largest] > total_words
    ):
        marked = [block.element.article is largest for block in blocks]
    else:
        marked = [block.element.in_main for block in blocks]
    return (
        [_MARKED if inside else _OUTSIDE for inside in marked]
        if any(marked)
        else [_UNMARKED] * len(blocks)
    )


def _find_continuations(blocks: Sequence[Block]) -> list[bool]:
    """Flag blocks that continue the previous block or belong to a container embedded in a longer text."""
    offsets = list(accumulate((block.words for block in blocks), initial=0))
    by_container = defaultdict(list)
    for i, block in enumerate(blocks):
        by_container[block.element.container].append(i)
    depth_deltas = [0] * (len(blocks) + 1)
    for indices in by_container.values():
        if (
            2 * sum(blocks[i].words for i in indices)
            > offsets[indices[-1] + 1] - offsets[indices[0]]
        ):
            depth_deltas[indices[0] + 1] += 1
            depth_deltas[indices[-1] + 1] -= 1
    continuations = [
        False,
        *(block.continues(prev_block) for prev_block, block in pairwise(blocks)),
    ]
    return [
        depth > 0 or continues
        for depth, continues in zip(accumulate(depth_deltas), continuations)
    ]


def _tokenize_blocks(
    blocks: Sequence[Block], zones: Sequence[str]
) -> Iterator[list[tuple[Token, int]]]:
    """Yield two lists of (token, count) pairs per block: its leading tags, then its content."""

    def tokenize_tags(
        names: Sequence[str], zone: str, kind: str
    ) -> list[tuple[Token, int]]:
        return [
            ((zone, kind, name if name in _WEIGHTED_TAGS else "other"), 1)
            for name in names
        ]

    for block, continues, (prev_zone, zone) in zip(
        blocks, _find_continuations(blocks), pairwise([None, *zones])
    ):
        enters_landmark = zone == _MARKED != prev_zone
        yield tokenize_tags(
            block.leading,
            _OUTSIDE if enters_landmark else zone,
            "joint" if continues else "boundary",
        )
        plain = (
            zone,
            "word",
            "long" if block.words >= _LONG_BLOCK_WORDS else "short",
        ), block.words - block.link_words
        yield [
            plain,
            ((zone, "word", "link"), block.link_words),
            *tokenize_tags(block.inner, zone, "inner"),
        ]


def _labelled_tokens(page: str, label: str | None) -> Iterator[tuple[Token, int, bool]]:
    blocks = parse_blocks(page)
    zones = _assign_zones(blocks)
    unmarked = [_UNMARKED] * len(blocks)
    if label is not None:
        label_lines = set(label.split("\n"))
        content_range = find_max_subarray(
            block.words if block.text in label_lines else -1 for block in blocks
        )
    elif _MARKED in zones:
        content_range = range(
            zones.index(_MARKED), len(zones) - zones[::-1].index(_MARKED)
        )
    else:
        return
    content_positions = range(2 * content_range.start + 1, 2 * content_range.stop)
    for zone_variant in [zones] if zones == unmarked else [zones, unmarked]:
        for position, group in enumerate(_tokenize_blocks(blocks, zone_variant)):
            for token, count in group:
                yield token, count, position in content_positions
