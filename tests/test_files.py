import os
import time

from lakegate.plans import documents
from lakegate.sources.files import read_documents


def test_lookups_on_document_files(spark, scratch_dir):
    # Documents made up for the test.
    files = {
        "good.conf": b'\r\n{"ingest": {"SET_TIME_MONTH": "03", "SOURCES": ["a", 1]}}\n',
        "no_list.conf": '{"ingest": {"DESCRIPTION": "añ"}}'.encode(),
        "marked.conf": b'\xef\xbb\xbf{"ingest": {}}',
        "broken.conf": b'{"ingest": \xff',
        "empty.conf": b"",
    }
    for name, content in files.items():
        with open(os.path.join(scratch_dir, name), "wb") as out:
            out.write(content)
    rows = documents.param_file_lookup(spark, "file://" + scratch_dir).collect()
    assert {os.path.basename(r.file): (r.n_bytes, r.error, r.month, r.sources) for r in rows} == {
        "good.conf": (len(files["good.conf"]), False, "03", ["a", "1"]),
        "no_list.conf": (len(files["no_list.conf"]), False, "noFound", None),
        "marked.conf": (len(files["marked.conf"]), True, None, None),
        "broken.conf": (len(files["broken.conf"]), True, None, None),
        "empty.conf": (0, True, None, None),
    }


def test_many_small_files_are_listed_quickly(spark, scratch_dir):
    for number in range(3000):
        with open(os.path.join(scratch_dir, f"{number}.conf"), "w") as out:
            out.write("{}" * (number % 10))
    for name in ("_SUCCESS", ".hidden", "late.conf._COPYING_"):
        open(os.path.join(scratch_dir, name), "w").close()
    began = time.monotonic()
    files = read_documents(spark, "file://" + scratch_dir)
    assert files.selectExpr("count(*)", "count_if(n_bytes = 0)", "sum(n_bytes)").first()[:] == (3000, 300, 27000)
    assert read_documents(spark, f"file://{scratch_dir}/1*.conf").count() == 1111
    assert time.monotonic() - began < 60
