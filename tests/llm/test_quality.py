"""Quality rules against hand-counted texts; all texts are made up for the tests."""

import random
import string

import pytest

from gridcube.llm import quality

PROSE = (
    "The ferry left the harbour before dawn while gulls circled over the nets. "
    "Nobody on deck spoke, although the captain hummed an old tune and watched the tide tables. "
    "By noon we could see the lighthouse, a white mark against slate hills, and someone made coffee. "
    "Rain came later; it softened the far shore until only its outline remained between sea and cloud."
)


def judged(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = df.select("doc_id", quality.verdict(df["text"]).alias("v")).select("doc_id", "v.*").collect()
    return [r for r in sorted(rows, key=lambda r: r["doc_id"])]


def test_counts(spark):
    rows = judged(spark, ["a b|c\na b|c\n \n \nx#", None, "", "a b c d e a b c d e"])
    assert (rows[0]["n_words"], rows[0]["word_chars"], rows[0]["n_symbols"], rows[0]["n_dup_lines"]) == (5, 10, 3, 1)
    assert [rows[k]["n_words"] for k in (1, 2)] == [0, 0]
    assert not rows[1]["kept"] and rows[1]["base_failed"]
    # Only the window "a b c d e" occurs twice; it covers all ten words.
    assert rows[3]["n_repeat_words"] == 10 and rows[3]["base_failed"]


def test_repeats_match_brute_force():
    rng = random.Random(3)
    for _ in range(200):
        words = [rng.choice([b"a", b"b"]) for _ in range(rng.randrange(30))]
        grams = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        hit = {k + d for k, g in enumerate(grams) if grams.count(g) > 1 for d in range(5)}
        assert quality.repeated_words(words) == len(hit)


def test_bands(spark):
    rng = random.Random(5)
    noise = " ".join("".join(rng.choices(string.ascii_letters + string.digits, k=12)) for _ in range(200))
    numbered = "\n".join(f"row {k} ok" for k in range(400))  # no window of five words occurs twice
    prose, noisy, dull = judged(spark, [PROSE, noise, numbered])
    assert prose["kept"]
    assert not noisy["base_failed"] and not noisy["kept"]
    assert not dull["base_failed"] and not dull["kept"]


def test_noise_after_the_last_full_chunk():
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("etaoinshrdlu", k=rng.randrange(2, 9))) for _ in range(900)]
    prose = " ".join(rng.choices(vocabulary, k=3000)).encode()
    noise = "".join(rng.choices(string.ascii_letters + string.digits + " ", k=4000)).encode()
    compressor = quality.zstandard.ZstdCompressor(level=3, write_content_size=False)
    ratio, n_chunks, n_bad = quality.judge_text((prose[:4096] + noise).decode(), compressor)[-3:]
    assert quality.in_band(ratio, 8096) and (n_chunks, n_bad) == (2, 1)
    assert not quality.judge_text((prose[:4096] + noise).decode(), compressor)[6]
    assert quality.judge_text(prose[:8096].decode(), compressor)[6]


@pytest.mark.parametrize("size,lengths", [(0, []), (100, [100]), (4096, [4096]), (4196, [4196]), (4352, [4096, 256]), (12000, [4096, 4096, 3808])])
def test_chunks_cover_the_text(size, lengths):
    data = bytes(k % 251 for k in range(size))
    assert [len(c) for c in quality.chunks_of(data)] == lengths and b"".join(quality.chunks_of(data)) == data


def test_keeps_columns_and_empty_tables(spark):
    df = spark.createDataFrame([(1, PROSE, "x"), (2, None, None)], "doc_id long, text string, kept string")
    good = quality.keep_good(df)
    assert good.columns == df.columns and [tuple(r) for r in good.collect()] == [(1, PROSE, "x")]
    assert quality.keep_good(df.limit(0)).count() == 0


@pytest.mark.parametrize("size,ratio,inside", [(10, 3.0, True), (300, 0.5, True), (300, 0.1, False), (9000, 0.9, False)])
def test_band_limits(size, ratio, inside):
    assert quality.in_band(ratio, size) is inside
