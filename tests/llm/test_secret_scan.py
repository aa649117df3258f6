"""Secret scans: a changed rule, texts full of matches, and all columns against a plain search."""

import hashlib
import re
import time

from pyspark.sql import functions as F

from xylem.llm import jobs, secret_scan

ASSIGN = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def base_spans(text):
    found = [(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    return sorted(found + [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24])


def test_all_columns_are_those_of_a_plain_search(spark, scratch_dir):
    # Credentials made up for the test.
    key, digest = "AKIA" + "ABCD" * 4, "0123456789abcdef" * 2
    texts = [None, "", "no secret", f"é😀 token={digest} {key}", f'API_KEY: "{key}x" passwd = abc', digest + key, f"Secret='a.b-c/d=' {digest}",
             "tokentoken: aaaaaa;password:bbbbbb", f"{digest}\n" * 300, f"{digest}\n" * 300]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    for row in jobs.secret_spans(spark, scratch_dir).collect():
        found = base_spans(texts[row["doc_id"]] or "")
        kinds = [s[3] for s in found]
        listed = ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in found)
        assert (row["n_assign"], row["n_access"], row["n_hex"]) == tuple(map(kinds.count, ("assign", "access", "hex"))), row
        assert row["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest() and set(listed.split(",")) <= set(row["spans"].split(","))


def test_a_changed_rule_replaces_its_findings(spark):
    docs = spark.createDataFrame([(1, "0123456789abcdef" * 2 + " token=abcdefg")], "doc_id long, text string")
    ledger = secret_scan.scan_unseen(docs)
    stricter = tuple(secret_scan.SecretRule("hex", "[0-9a-f]{64,}", version=2) if r.kind == "hex" else r for r in secret_scan.RULES)
    new = secret_scan.scan_unseen(docs, ledger, rules=stricter)
    assert [r["ran"] for r in new.collect()] == [["hex@2"]]
    kinds = lambda rules: [s["kind"] for s in secret_scan.findings_by_path(docs, ledger.unionByName(new), rules=rules).first()["found"]]
    assert kinds(secret_scan.RULES) == ["hex", "assign"] and kinds(stricter) == ["assign"]


def test_time_grows_with_the_matches_only(spark):
    took = []
    for n in (20_000, 20_000, 80_000):
        docs = spark.createDataFrame([(1, ("0123456789abcdef" * 2 + " ") * n)], "doc_id long, text string")
        began = time.time()
        assert secret_scan.scan_unseen(docs).select(F.size("found")).first()[0] == n
        took.append(time.time() - began)
    assert took[2] < 10 * took[1] + 5
