"""Extract the main text of web pages using line-block text density.

With the markup stripped, an article is a run of long lines, while menus and layout produce short or blank ones. Text
length is summed over a sliding window of lines. The sum rises sharply where the article begins and drops to zero where
it ends, and the lines in between are kept. Extraction runs within each partition and needs no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from millwatch.llm.html_lines import Line, strip_markup
from millwatch.llm.workers import map_texts
from millwatch.sources.sizes import repartition_if_small

# An `article` or `main` element is treated as the main content if it holds at least this fraction of the text.
MIN_MARKED_CONTENT_RATIO = 0.1


@dataclass(frozen=True)
class TextDensityConfig:
    """Thresholds for detecting content spans.

    A span is dense if a window of `lines` lines reaches `surge_chars` characters. The densest window always qualifies,
    however short the article. A dense span is kept if it has at least `min_share` of the characters of the longest one.
    """

    lines: int = 3
    surge_chars: int = 200
    min_share: float = 0.25


def extract(
    pages: DataFrame, config: TextDensityConfig = TextDensityConfig()
) -> DataFrame:
    """Return `page_id`, `url` and `text` for each page. The text is empty if the page is null or has no article.

    Malformed HTML is parsed on a best-effort basis, pages are never truncated, and duplicate rows are preserved.
    """

    def extract_batch(html_batch: pa.Array) -> list[pa.Array]:
        return [
            pa.array(
                [extract_main_text(page, config) for page in html_batch.to_pylist()],
                pa.string(),
            )
        ]

    return map_texts(
        repartition_if_small(pages.select("page_id", "url", "html"), "page_id"),
        "html",
        extract_batch,
        "text string",
    )


def extract_main_text(
    page: str, config: TextDensityConfig = TextDensityConfig()
) -> str:
    """Return the text blocks from the first content span through the last, separated by blank lines.

    Character references are decoded. If no text is found, a page-level wrapper may have been misclassified as
    boilerplate, so extraction is retried with `article` elements exempt.
    """
    for exempt_tags in ({"main"}, {"main", "article"}):
        lines = strip_markup(page, config.lines, exempt_tags)
        if (lengths := _get_content_lengths(lines)).any():
            spans = find_content_spans(lengths, config)
            keep_mask = lengths > 0
            for start, end in spans:
                keep_mask[start:end] = True
            selected_texts = (
                lines[index].text
                for index in range(spans[0][0], spans[-1][1])
                if keep_mask[index]
            )
            return "\n\n".join(filter(None, selected_texts))
    return ""


def find_content_spans(
    lengths: np.ndarray, config: TextDensityConfig
) -> list[tuple[int, int]]:
    """Return the half-open line range of each span that meets the density and length thresholds."""
    window_sums = np.convolve(lengths, np.ones(config.lines, np.int64))
    starts, ends = (
        np.flatnonzero(np.diff(window_sums > 0, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    is_dense = np.maximum.reduceat(window_sums, starts) >= min(
        config.surge_chars, window_sums.max()
    )
    span_totals = np.add.reduceat(window_sums, starts) * is_dense
    is_content = is_dense & (span_totals >= config.min_share * span_totals.max())
    return list(
        zip(starts[is_content].tolist(), (ends[is_content] - config.lines + 1).tolist())
    )


def _get_content_lengths(lines: list[Line]) -> np.ndarray:
    """Return the line lengths, zeroing lines outside `article` or `main` if those elements hold enough of the text."""
    lengths, priorities = (
        np.array([(line.length, line.mark) for line in lines], np.int64)
        .reshape(-1, 2)
        .T
    )
    eligible = [
        priority
        for priority in set(priorities.tolist())
        if lengths[priorities >= priority].sum()
        >= MIN_MARKED_CONTENT_RATIO * lengths.sum()
    ]
    return lengths * (priorities >= max(eligible, default=0))
