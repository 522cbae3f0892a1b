"""Extract the main text of web pages as the maximum-scoring contiguous span of tokens.

Words score above zero and tags below. The magnitude depends on how often tokens of the same kind
and page zone were main text in labelled pages. A single linear scan then finds the span with the
highest total score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.llm.html_tokens import DENSE, INSIDE, OUTSIDE, SPARSE, Token, tokenize
from tallyard.llm.tables import encode_utf8
from tallyard.llm.workers import map_rows, make_text_udf

# Number of main-text words needed to offset one boilerplate tag, both at full confidence.
TAG_COST = 3.25

# Smoothing: the prior probability of main text in each zone, and its pseudo-count in tokens.
_PRIOR_SHARE = {INSIDE: 0.99, OUTSIDE: 0.01, DENSE: 0.9, SPARSE: 0.3}
_PRIOR_UNITS = 5


@dataclass(frozen=True)
class TokenWeights:
    """The fraction of token occurrences that were main text, keyed by (kind, zone)."""

    shares: Mapping[tuple[str, str], float] = field(default_factory=dict)

    def score(self, token: Token) -> float:
        zone = token.declared or token.density
        main_prob = self.shares.get((token.kind, zone)) or _PRIOR_SHARE[zone]
        return (
            TAG_COST * (main_prob - 1)
            if token.text is None
            else main_prob * token.units
        )

    def main_text(self, html: str) -> str:
        """Return the text of the blocks that overlap the highest-scoring token span."""
        tokens = tokenize(html)
        start, end = find_max_subarray(map(self.score, tokens))
        return "\n".join(
            text
            for low, high, text in _iter_text_blocks(tokens)
            if low < end and high > start
        )


def fit_weights(
    pages: DataFrame, label: str | None = None, max_pages: int = 5000
) -> TokenWeights:
    """Fit token weights on the ``max_pages`` pages with the lowest ``page_id`` hashes.

    ``label`` names the column with the ground-truth main text. An unlabelled page is labelled from
    its markup if that declares an article, and skipped otherwise. Each page is also counted as if
    it declared no article, so that the model generalizes to pages without such markup.
    """
    sampled_ids = (
        pages.select("page_id").orderBy(F.xxhash64("page_id")).limit(max_pages)
    )
    labelled = pages.select(
        "page_id", encode_utf8("html"), label or F.lit(None).cast("string")
    )
    sample = labelled.join(F.broadcast(sampled_ids), "page_id", "left_semi").drop(
        "page_id"
    )
    counts = map_rows(
        sample, _count_tokens, "kind string, zone string, main bigint, units bigint"
    )
    totals = counts.groupBy("kind", "zone").sum("main", "units").collect()
    return TokenWeights(
        {
            (kind, zone): (n_main + _PRIOR_UNITS * _PRIOR_SHARE[zone])
            / (n_total + _PRIOR_UNITS)
            for kind, zone, n_main, n_total in totals
        }
    )


def extract_main_text(pages: DataFrame, weights: TokenWeights) -> DataFrame:
    """Return ``page_id``, ``url`` and the extracted main ``text`` for every row.

    Character references are decoded, whitespace within a block is collapsed, and blocks are trimmed
    and joined with newlines. Menus, ads, forms, comments and other boilerplate are removed even in
    the middle of the article. If several spans tie for the best score, the first is used.

    A null or empty page, or one without words, yields an empty string. Long and malformed pages are
    parsed in full. Null ids, null URLs and duplicate rows are preserved, other columns are ignored,
    and empty input returns no rows.
    """
    extract_udf = make_text_udf(
        pages.sparkSession,
        lambda htmls: [weights.main_text(html) for html in htmls],
        "string",
    )
    return pages.select("page_id", "url", extract_udf("html").alias("text"))


def find_max_subarray(scores: Iterable[float]) -> tuple[int, int]:
    """Return the start and exclusive end of the first maximum-sum subarray (Kadane's algorithm).

    The range is empty if no score is positive.
    """
    best_sum = 0.0
    best_span = (0, 0)
    running_sum = 0.0
    start = 0
    for i, score in enumerate(scores):
        if running_sum <= 0:
            running_sum, start = 0.0, i
        running_sum += score
        if running_sum > best_sum:
            best_sum, best_span = running_sum, (start, i + 1)
    return best_span


def _iter_text_blocks(tokens: Sequence[Token]) -> Iterator[tuple[int, int, str]]:
    """Yield the start, exclusive end and whitespace-normalized text of each non-empty block."""
    boundaries = [i for i, token in enumerate(tokens) if token.ends_block]
    for low, high in pairwise([-1, *boundaries, len(tokens)]):
        if words := "".join(
            [token.text or "" for token in tokens[low + 1 : high]]
        ).split():
            yield low + 1, high, " ".join(words)


def _count_tokens(pages: Iterable[tuple]) -> Iterator[tuple]:
    main_counts, total_counts = Counter(), Counter()
    for html, true_text in pages:
        tokens = tokenize(html.decode(errors="replace"))
        for token, is_main in zip(
            tokens, _label_tokens(tokens, true_text), strict=False
        ):
            for zone in filter(None, (token.declared, token.density)):
                main_counts[token.kind, zone] += token.units * is_main
                total_counts[token.kind, zone] += token.units
    return (
        (*feature, main_counts[feature], count)
        for feature, count in total_counts.items()
    )


def _label_tokens(tokens: Sequence[Token], true_text: str | None) -> list[bool]:
    """Return whether each token is main text, or an empty list if the page cannot be labelled."""
    if true_text is None:
        return [token.declared == INSIDE for token in tokens if token.declared]
    true_lines = {" ".join(line.split()) for line in true_text.splitlines()}
    blocks = list(_iter_text_blocks(tokens))
    matched = [(low, high) for low, high, text in blocks if text in true_lines]
    first, last = (matched[0][0] - 1, matched[-1][1]) if matched else (0, -1)
    labels = [first <= i <= last for i in range(len(tokens))]
    for low, high, text in blocks:
        labels[low:high] = [text in true_lines] * (high - low)
    return labels
