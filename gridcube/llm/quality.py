"""Quality rules: word and line counts, and Zstandard compression bands.

Text that compresses far better than prose is repetitive; text that hardly
compresses is noise. Both limits depend on length, because a short text
compresses worse than a long one of the same kind. Whole documents and
their chunks, which cover every byte, are measured, so that a long document
cannot hide a repetitive or random half behind an unremarkable average.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcube.session import configure
from gridcube.sources import tables

# (bytes from which a band holds, lowest ratio, highest ratio); compressed
# bytes / raw bytes. Below the first length no ratio is informative.
BANDS = ((256, 0.30, 0.85), (1024, 0.28, 0.70), (8192, 0.24, 0.65))
CHUNK_BYTES = 4096
# Share of a document's bytes that may lie in chunks outside their band.
MAX_BAD_CHUNKS = 0.3

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW = 5
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"

VERDICT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, ratio double, n_chunks int, n_bad_chunks int"
)


def in_band(ratio: float, size: int) -> bool:
    """Whether a compression ratio is usual for a text of ``size`` bytes."""
    at = bisect_right(BANDS, size, key=lambda band: band[0]) - 1
    return at < 0 or BANDS[at][1] <= ratio <= BANDS[at][2]


def chunks_of(data: bytes) -> list[bytes]:
    """The text in chunks; the last one is as long as what is left.

    A rest too short to judge joins the chunk before it.
    """
    starts = [*range(0, len(data), CHUNK_BYTES)]
    if len(starts) > 1 and len(data) - starts[-1] < BANDS[0][0]:
        starts.pop()
    return [data[a:b] for a, b in zip(starts, [*starts[1:], len(data)])]


def repeated_words(words: list[bytes]) -> int:
    """Words inside a window of five that the text holds twice or more."""
    windows = list(zip(*(words[k:] for k in range(WINDOW))))
    if len(set(windows)) == len(windows):
        return 0
    counts, covered, end = Counter(windows), 0, 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            covered += start + WINDOW - max(start, end)
            end = start + WINDOW
    return covered


def judge_text(text: str | None, compressor: zstandard.ZstdCompressor) -> tuple:
    """All figures of one text, in the order of ``VERDICT``; null counts as empty."""
    text = text or ""
    data = text.encode()
    words = data.split()  # bytes.split() cuts at exactly the characters of SPACES
    seen: set[bytes] = set()
    dup_lines = 0
    for line in data.split(b"\n"):
        if line in seen:
            dup_lines += 1
        elif line and not line.isspace():
            seen.add(line)
    repeats = repeated_words(words)
    failed = len(words) < MIN_WORDS or 100 * repeats > MAX_REPEAT_PERCENT * len(words)

    ratio = len(compressor.compress(data)) / len(data) if data else 0.0
    chunks = chunks_of(data)
    # A single chunk is the whole text, whose ratio is known.
    ratios = [ratio] if len(chunks) == 1 else [len(compressor.compress(c)) / len(c) for c in chunks]
    bad = [len(c) for c, r in zip(chunks, ratios) if not in_band(r, len(c))]
    kept = not failed and in_band(ratio, len(data)) and sum(bad) <= MAX_BAD_CHUNKS * len(data)
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        dup_lines,
        repeats,
        failed,
        kept,
        ratio,
        len(chunks),
        len(bad),
    )


def verdict(text: Column) -> Column:
    """A struct with the fields of ``VERDICT`` for each text; never null.

    A null text counts as empty, has no words and so is not kept. Equal texts
    get equal verdicts, whatever their row.
    """
    names = [field.split()[0] for field in VERDICT.split(", ")]

    @F.pandas_udf(VERDICT)
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        compressor = zstandard.ZstdCompressor(level=3, write_content_size=False)
        for texts in batches:
            yield pd.DataFrame([judge_text(t, compressor) for t in texts], columns=names)

    return judge(text)


def keep_good(documents: DataFrame) -> DataFrame:
    """The documents that pass every rule, with all their columns unchanged."""
    return documents.filter(verdict(F.col("text"))["kept"])


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Figures and verdict of every document."""
    documents = tables.read_table(configure(spark), folder, "documents")
    return documents.select("doc_id", verdict(F.col("text")).alias("v")).select("doc_id", "v.*")
