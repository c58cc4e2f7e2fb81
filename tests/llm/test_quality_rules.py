"""The ledger of quality rules against plain Python. All texts are made up."""

import random
import re

from ordersmith.llm import queries, quality_rules


def plain_measures(text):
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words, directly from their definitions."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            sum(line in lines[:i] for i, line in enumerate(lines)), len(inside))


def texts():
    draw = random.Random(3)
    sentence = [" ".join(draw.choices(["one", "two", "é†", "red#", "sun set", "𝄞"], k=9)) for _ in range(6)]
    found = [None, "", " \n\t", "a", "x " * 40, "same line\nsame line\r\nsame line\n \n \n", "a b c d e f g h " * 2 + "a b c", "###", "\x1c a"]
    found += ["\n".join(draw.choices(sentence, k=n)) for n in range(1, 12)]
    found += [" ".join(draw.choices("ab", k=60)), " ".join(map(str, range(5000))) + " 1 2 3 4 5 6 7 8 9"]
    return found


def test_ledger_equals_the_definitions(spark, tmp_path):
    rows = [(i, t, "x", 1) for i, t in enumerate(texts())]
    docs = spark.createDataFrame([*rows, rows[4], (None, "no id", "x", 1)], "doc_id long, text string, failed string, n_words int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.rule_verdicts(spark, str(tmp_path))
    assert found.columns == ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed"]
    rows = found.collect()
    assert len(rows) == len(texts()) + 2
    for r in rows:
        measures = plain_measures(texts()[r.doc_id] if r.doc_id is not None else "no id")
        assert tuple(r)[1:6] == measures
        assert r.base_failed == (measures[0] < 20 or 100 * measures[4] > 30 * measures[0])
        assert r.kept == (r.failed == 0) and not (r.base_failed and r.kept)
    assert quality_rules.judge(docs.where("false")).count() == 0


def test_rules_spare_plain_prose_and_reject_junk(spark):
    prose = ("The river rises in the hills and turns west below the old mill. In spring its banks are under water for weeks, "
             "and nobody crosses before the ferry runs again. Most families keep a boat, which they mend in the winter months.")
    rows = [("prose", prose), ("symbols", re.sub(" ", " ### ", prose)), ("digits", " ".join(map(str, range(100, 160)))),
            ("lines", "\n".join([prose] * 3)), ("joined", prose.replace(" ", "-") + " " + " ".join("abcdefghijklmnopqrst"))]
    docs = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(rows)], "doc_id long, text string")
    kept = quality_rules.judge(docs).where(quality_rules.passes(quality_rules.CURRENT)).select("doc_id").collect()
    assert [rows[r.doc_id][0] for r in kept] == ["prose"]


def test_ablations_count_what_each_rule_changes(spark):
    names = list(quality_rules.RULES)
    draw = random.Random(4)
    failed = [draw.choice([0, 0, 1, 2, 3, 4, 8, 12, 63]) for _ in range(200)]
    policies = {"one": (names[0],), "three": (names[0], names[2], names[3])}
    ledger = spark.createDataFrame([(i, f) for i, f in enumerate(failed)], "doc_id long, failed long")
    found = {(r.policy, r.rule): (r.kept, r.failed, r.kept_without) for r in quality_rules.ablations(ledger, policies).collect()}
    bit = {name: 1 << i for i, name in enumerate(names)}

    def passing(rules):
        return sum(not any(f & bit[rule] for rule in rules) for f in failed)

    assert found == {(policy, rule): (passing(rules), sum(1 for f in failed if f & bit[rule]), passing(set(rules) - {rule}))
                     for policy, rules in policies.items() for rule in rules}
    assert {(r.kept, r.failed, r.kept_without) for r in quality_rules.ablations(ledger.where("false"), policies).collect()} == {(0, 0, 0)}
