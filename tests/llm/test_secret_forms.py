"""Which long tokens count as secrets. All keys and texts are made up."""

import random
import string

from ordersmith.llm import secret_scan

ORDINARY = ["=" * 24, "-" * 40, "_" * 21, "src/main/java/com/example/app", "data/reports/monthly/summary_table", "0" * 30, "1234567890" * 3,
            "well-known-and-often-used-forms", "internationalization_of_messages", "+" * 25, "chapter-one/section-two/part-three"]
WORDS = ("the connection handler reads monthly reports from example tables and writes summary messages for other people who often "
         "use known forms of international data in chapter section part main source java application").split()


def made_up_keys(count=60):
    draw = random.Random(8)
    return ["".join(draw.choices(alphabet, k=40)) for alphabet in (
        string.ascii_letters + string.digits, string.ascii_letters + string.digits + "+/", string.hexdigits[:16]) for _ in range(count // 3)]


def test_rulers_and_paths_are_no_secrets_but_keys_are(spark):
    texts = [" ".join(WORDS)] * 20 + ORDINARY + made_up_keys()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, cleaned string")
    spans = {r.doc_id: [s.kind for s in r.spans] for r in secret_scan.find_secrets(docs).collect()}
    assert [t for i, t in enumerate(texts) if "random" in spans[i] and t in ORDINARY] == []
    keys = range(20 + len(ORDINARY), len(texts))
    assert sum(bool(spans[i]) for i in keys) >= 0.95 * len(keys)
    clean = secret_scan.redact(docs)
    assert clean.columns == docs.columns and {r.cleaned for r in clean.collect()} == {"x"}


def test_tokens_beside_many_spans():
    token = "Q" * 30
    text = " ".join(f"secret={n:08} {token}" for n in range(20_000))
    spans = secret_scan.known_secrets(text)
    assert len(spans) == len(secret_scan.unclaimed_tokens(text, spans)) == 20_000
    assert secret_scan.unclaimed_tokens(token, [(0, 0, 5)]) == secret_scan.unclaimed_tokens(token, [(29, 0, 40)]) == []
