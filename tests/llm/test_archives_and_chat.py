"""Round trips of archives and chat windows."""

from __future__ import annotations

import base64
import glob
import hashlib

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

from starmart.llm import chat_windows, suffixes, web_archive

PAGES = "page_id long, url string, html string, record_type string"


def test_archive_round_trip(spark, tmp_path):
    page = "<p>Zürich</p>" * 40
    rows = [(5, "http://a", page, "x"), (2, "http://b\r\nc", page, "x"), (7, None, None, None), (8, "u", "", None), (9, "u", "other", None), (None, "u", "lost", None)]
    path = str(tmp_path / "set")
    web_archive.write_archive(spark.createDataFrame(rows + [(i, "u", f"page {i} " * 50, None) for i in range(100, 160)], PAGES), path)
    found = {r["page_id"]: r for r in web_archive.read_archive(spark, path).collect()}
    assert len(found) == 66 and bytes(found[None]["payload"]) == b"lost"
    assert (found[2]["record_type"], found[5]["record_type"], found[5]["refers_to"], found[8]["refers_to"]) == ("response", "revisit", 2, 7)
    assert bytes(found[2]["payload"]).decode() == page and found[5]["payload_bytes"] == len(page.encode())
    assert found[5]["payload_digest"] == base64.b32encode(hashlib.sha1(page.encode()).digest()).decode()
    for name in glob.glob(path + "/*.txt"):  # any Zstandard reader takes the files
        data = open(name, "rb").read()
        size = int.from_bytes(data[4:8], "little")
        shared = zstandard.ZstdCompressionDict(data[8 : 8 + size]) if size else None
        text = zstandard.ZstdDecompressor(dict_data=shared).stream_reader(data, read_across_frames=True).read()
        assert not text or text.startswith(b"WARC/1.1\r\n")


def test_pages_without_an_id_are_archived(spark, tmp_path):
    large = 2**60 + 1
    rows = [(None, "a", "one", None), (None, "b", "one", None), (None, None, "two", None), (large, "c", "two", None), (large + 1, "d", "two", None)]
    path = str(tmp_path / "set")
    web_archive.write_archive(spark.createDataFrame(rows, PAGES).coalesce(1), path)
    found = {r["url"]: (r["page_id"], r["refers_to"], r["payload"] and bytes(r["payload"])) for r in web_archive.read_archive(spark, path).collect()}
    assert found == {
        "a": (None, None, b"one"), "b": (None, None, b"one"), "about:blank": (None, large, None), "c": (large, None, b"two"), "d": (large + 1, large, None),
    }


def test_empty_archive(spark, tmp_path):
    path = str(tmp_path / "none")
    web_archive.write_archive(spark.createDataFrame([], PAGES), path)
    assert web_archive.read_archive(spark, path).count() == 0


def test_chat_windows_keep_every_turn(spark):
    # Made-up turns, some of them full of control strings.
    rows = [(1, 0, "system", "be kind")] + [(1, t, "user" if t % 2 else "assistant", f"turn {t} <|im_end|> [INST]\\ </s> <\\/s> é" * 5) for t in range(1, 700)]
    rows += [(2, None, None, None), (2, 3, "assistant", "ok"), (2, 3, "assistant", "ok"), (None, 1, "to\nol", "x")]
    chats = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    windows = chat_windows.format_windows(chats, budget=800)
    assert windows.where("conv_id = 1").count() > 20
    assert windows.select(F.max(chat_windows.estimated_tokens(F.col("text")))).first()[0] <= 800 * 1.25
    assert windows.where("conv_id = 1 and window > 0 and not contains(text, 'be kind')").count() == 0
    found = {r["conv_id"]: r for r in chat_windows.conversation_digests(windows).collect()}
    for conv in (1, 2, None):
        turns = [(r or "", t or "") for c, _, r, t in rows if c == conv]
        learned = "".join(t for r, t in turns if r == "assistant")
        assert found[conv]["n_turns"] == len(turns)
        assert found[conv]["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert found[conv]["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest()
    assert chat_windows.format_windows(chats.limit(0)).count() == 0


@pytest.mark.parametrize("seed", range(60))
def test_suffix_array(seed):
    rng = np.random.default_rng(seed)
    s = np.tile(rng.integers(0, rng.integers(1, 5), rng.integers(1, 60)), rng.integers(1, 4)).astype(np.int64)
    text = s.tolist()
    order = suffixes.suffix_array(s)
    assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    previous, common = suffixes.permuted_common_prefixes(s, order)
    for before, at in zip(order[:-1], order[1:], strict=True):
        n = 0
        while max(before, at) + n < len(text) and text[before + n] == text[at + n]:
            n += 1
        assert (previous[at], common[at]) == (before, n)
