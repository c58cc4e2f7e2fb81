"""Spelling variants against a comparison of all words. All words are made up."""

import random

from ordersmith.llm import spelling_variants


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_groups(counts):
    """word -> (form, root, near words), comparing every word with every other."""
    near = {w: [v for v in counts if one_edit_apart(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v)) for w in counts if near[w]}
    form = {w: v for w, v in best.items() if counts[v] >= 5 * counts[w]}

    def root(word):
        return root(form[word]) if word in form else word

    return {w: (form.get(w), root(w), counts[w], len(near[w]), counts.get(form.get(w))) for w in counts}


def grouped(spark, counts):
    vocabulary = spark.createDataFrame([(w, n, "x") for w, n in counts.items()], "word string, n long, form string")
    return {r.word: tuple(r)[1:] for r in spelling_variants.group_variants(vocabulary).collect()}


def test_groups_equal_a_comparison_of_all_words(spark):
    draw = random.Random(2)
    words = {"".join(draw.choices("abgmàÿ", k=draw.randint(6, 8))) for _ in range(400)}
    counts = {w: draw.choice([5, 5, 7, 30, 200, 1000]) for w in words}
    # Chains, ties, repeated letters and words far beyond 64 bits.
    counts |= {"colour": 5000, "color": 900, "colouur": 40, "colouuur": 8, "ccolouur": 8, "aaaaaa": 5, "aaaaaaa": 25, "aaaaaaaa": 125}
    counts |= {"ab" * 5000: 5, "ab" * 4999 + "a": 30, "ab" * 4999 + "c": 30}
    found = grouped(spark, counts)
    assert found == plain_groups(counts)
    assert found["colouuur"][:2] == ("colouur", "colour") and found["ab" * 5000][0] == "ab" * 4999 + "a"


def test_empty_and_single_vocabularies(spark):
    assert grouped(spark, {"single": 5}) == {"single": (None, "single", 5, 0, None)}
    empty = spark.createDataFrame([], "word string, n long")
    assert spelling_variants.group_variants(empty).count() == 0


def test_words_of_texts(spark):
    texts = [(1, "Lettre ÉTÉ, don't×x÷ αβγ letter-box"), (2, None), (3, ""), (4, "123 \n"), (None, "Nul")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts], "doc_id long, text string, word string")
    found = [tuple(r) for r in spelling_variants.split_words(docs).collect()]
    assert found == [(1, "lettre"), (1, "ÉtÉ"), (1, "don"), (1, "t×x÷"), (1, "letter"), (1, "box"), (None, "nul")]
    often = spark.createDataFrame([(1, "letter")] * 5 + [(1, "lettre")] * 4 + [(1, "short")] * 9, "doc_id long, word string")
    assert [tuple(r) for r in spelling_variants.count_words(often).collect()] == [("letter", 5)]
