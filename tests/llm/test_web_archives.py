"""Archives written and read back; all pages are made up for the test."""

import gzip
import hashlib
import random
from base64 import b32encode
from collections import Counter, defaultdict
from pathlib import Path

from matchmart.llm.web_archives import read_archives, write_archives

COLUMNS = "page_id long, url string, html string, payload string, content long, refers_to long"


def made_up_pages():
    rng = random.Random(4)
    bodies = ["<p>same</p>", "", None, "<p>Größe 日本 😀</p>\r\n\r\nWARC/1.1\r\n", "x" * 300_000]
    rows = [(i, rng.choice(["https://a.example/1", "https://b.example/ü x\r\ny", "", None]),
             rng.choice([*bodies, f"<p>{i}</p>", f"<p>{i}</p>"]), "p", 1, 2) for i in range(400)]
    return rows + [rows[399], rows[399], rows[3], (None, "https://c.example", "<p>same</p>", None, None, None),
                   (None, None, "only here", None, None, None), (None, None, "only here", None, None, None)]


def expected(rows, min_bytes=0):
    largest = defaultdict(set)
    for page_id, _, html, *_ in rows:
        largest[html or ""].add(page_id)
    out = []
    for page_id, _, html, *_ in rows:
        payload = (html or "").encode()
        original = max((i for i in largest[html or ""] if i is not None), default=None)
        revisit = original is not None and page_id != original and len(payload) >= min_bytes
        out.append((page_id, len(payload), b32encode(hashlib.sha1(payload).digest()).decode(),
                    "revisit" if revisit else "response", original if revisit else None))
    return Counter(out)


def found(df):
    return Counter(map(tuple, df.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()))


def test_pages_come_back(spark, tmp_path):
    rows = made_up_pages()
    pages = spark.createDataFrame(rows, COLUMNS).repartition(7)
    manifest = write_archives(pages, f"{tmp_path}/all", archive_bytes=5_000).collect()
    assert len(manifest) > 8 and sum(m.records for m in manifest) == len(rows)
    (tmp_path / "all" / ".pages-00000-00000.warc.gz.99").write_bytes(b"left by a lost task")
    archives = read_archives(spark, f"{tmp_path}/all")
    assert found(archives) == expected(rows)
    texts = {(r.page_id, r.payload.decode()) for r in archives.where("record_type = 'response'").collect()}
    assert texts <= {(r[0], r[2] or "") for r in rows}
    write_archives(pages, f"{tmp_path}/large", min_revisit_bytes=100)
    assert found(read_archives(spark, f"{tmp_path}/large")) == expected(rows, 100)


def test_same_pages_give_the_same_archives(spark, tmp_path):
    pages = spark.createDataFrame(made_up_pages(), COLUMNS)
    for name in "one", "two":
        manifest = write_archives(pages, f"file://{tmp_path}/{name}", archive_bytes=5_000)
        for row in manifest.collect():
            data = (Path(tmp_path) / name / row.archive).read_bytes()
            assert (len(data), hashlib.sha256(data).hexdigest()) == (row.bytes, row.sha256)
            assert gzip.decompress(data).startswith(b"WARC/1.1\r\nWARC-Type: re")
    one, two = (sorted(spark.read.parquet(f"{tmp_path}/{name}/manifest").collect()) for name in ("one", "two"))
    assert one == two


def test_no_pages(spark, tmp_path):
    assert write_archives(spark.createDataFrame([], COLUMNS), f"{tmp_path}/none").count() == 0
    assert read_archives(spark, f"{tmp_path}/none").count() == 0
