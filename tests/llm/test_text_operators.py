"""Operators on single texts: tokens, languages, toxicity, fingerprints and pages."""

from __future__ import annotations

import base64
import os

import pytest
import tiktoken
from pyspark.sql import functions as F

from ledgerflow.llm import bpe, language, piecewise, templates, toxicity

from tests.conftest import spark

ODD_TEXTS = [None, "", " ", "a   b  c\n\n d \n e\t\tf  ", "\x1c y  \x85 z　 q", "don't  it's '", "a" * 3000, "é́²½ ٣٤ 漢字 🙂", "<|endoftext|>"]


@pytest.fixture(scope="module")
def rank_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_tokens_equal_merging_by_rank(spark, rank_path):
    with open(rank_path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    expected = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS * 2)), "doc_id long, text string").withColumn("ids", F.lit("x"))
    decoded = bpe.decode_ids(bpe.encode_texts(docs, rank_path), rank_path).collect()
    assert len(decoded) == 2 * len(ODD_TEXTS)
    for row in decoded:
        text = ODD_TEXTS[row["doc_id"] % len(ODD_TEXTS)] or ""
        assert row["ids"] == expected.encode_ordinary(text)
        assert bytes(row["decoded"]) == text.encode()
    assert bpe.encode_texts(docs.limit(0), rank_path).count() == 0


def test_languages_are_told_apart(spark):
    english, spanish = "the cat sat on the mat and that was that ", "el gato estaba en la casa y no quiere salir "
    rows = [(i, text * 3, label) for i, (text, label) in enumerate([(english, "en"), (spanish, "es")] * 5)]
    docs = spark.createDataFrame(rows + [(None, english, None)], "doc_id long, text string, lang string")
    sample = language.labelled_sample(docs, F.lit(True))
    assert set(sample) == {"en", "es"}
    asked = spark.createDataFrame([(1, "that mat"), (2, "la casa"), (3, None), (4, "12 !"), (4, "12 !"), (5, "½ ² Ⅷ")], "doc_id long, text string")
    found = [tuple(row)[:2] for row in language.identify_language(asked, sample).orderBy("doc_id").collect()]
    assert found == [(1, "en"), (2, "es"), (3, "und"), (4, "und"), (4, "und"), (5, "und")]
    assert language.identify_language(asked, {}).where("lang_pred <> 'und'").isEmpty()


def test_a_language_of_long_documents_is_learned(spark):
    rows = [(i, "the cat sat on the mat ", "en") for i in range(3)] + [(i, "el gato en la casa " * 2000, "es") for i in range(3, 6)] + [(6, "", "es")]
    sample = language.labelled_sample(spark.createDataFrame(rows, "doc_id long, text string, lang string"), F.lit(True))
    assert set(sample) == {"en", "es"} and 0 < len(sample["es"]) <= 3 * (language.SAMPLED_LENGTH + 1)


def test_word_order_decides_between_languages_with_the_same_words():
    parser = language.CrossParser((("aa", "so hat so red so"), ("bb", "so red hat so blue hat so green hat so")))
    assert parser.identify("Red hat")[0] == "bb"
    assert parser.identify("hat")[0] == "aa"


def test_suffix_automaton_holds_all_substrings():
    text = "abcbcabbcab"
    start = language.suffix_automaton(text)
    for piece in {text[i:j] for i in range(len(text)) for j in range(i + 1, len(text) + 1)}:
        assert language.phrase_count(piece, start) == 1
    assert language.phrase_count("abcxcab", start) == 2


def test_lexicon_sees_through_disguise_and_exceptions():
    # Made-up words for the test.
    lexicon = toxicity.Lexicon(words={"grolp": 2.0}, stems={"vark": 1.0}, exceptions=frozenset({"grolp fish"}), threshold=0.1)
    matcher = toxicity.LexiconMatcher(lexicon)
    assert matcher.weight("You GR0LP!") == matcher.weight("a grоlp") == 2.0
    assert matcher.weight("gr\u00f3lp") == matcher.weight("gro\u0301lp") == matcher.weight("gr\u00adolp") == matcher.weight("gro\u200blp") == 2.0
    assert matcher.weight("varkish") == 1.0
    assert matcher.weight("a grolp fish, grolps, ungrolp") == 0
    assert matcher.score(None) == matcher.score("") == 0 < matcher.score("grolp") < 1


def test_lexicon_is_learned_from_labels(spark):
    # Made-up words for the test.
    rows = [(i, f"some plain words number{i} " + ("zzwark" if i % 2 else "quite fine")) for i in range(60)]
    docs = spark.createDataFrame([*rows, (None, None), (99, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)] + [(None, 1), (500, 1), (41, None)], "doc_id long, toxic int")
    lexicon = toxicity.learn_lexicon(docs, labels, F.lit(True))
    scored = toxicity.score_toxicity(docs, lexicon).collect()
    assert {row["doc_id"]: row["predicted"] for row in scored} == {i: i % 2 for i in range(60)} | {None: 0, 99: 0}
    assert toxicity.without_toxic(docs, lexicon).count() == 32
    assert toxicity.learn_lexicon(docs, labels.limit(0), F.lit(True)) == toxicity.Lexicon()


def test_clean_words_with_a_toxic_start_are_exceptions(spark):
    # Made-up words for the test.
    toxic = [f"plain words {form} here" for form in ("zzwarker", "zzwarkish", "zzwarking", "zzwarks")] * 10
    clean = ["plain words here"] * 190 + ["plain words zzwarkfish here"] * 8
    docs = spark.createDataFrame(list(enumerate(toxic + clean)), "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") < len(toxic)).cast("int").alias("toxic"))
    lexicon = toxicity.learn_lexicon(docs, labels, F.lit(True))
    assert lexicon.exceptions == {"zzwarkfish"}
    assert toxicity.LexiconMatcher(lexicon).density("zzwarkfish") == 0 < toxicity.LexiconMatcher(lexicon).density("zzwarkest")


def test_fingerprints_follow_edits():
    text = " ".join(f"word{i * i % 9973}" for i in range(900))
    changed = text[:3000] + "EDIT" + text[3000:]
    own = piecewise.fingerprint(text)
    assert piecewise.likeness(own, piecewise.fingerprint(changed)) > 0.8
    assert piecewise.likeness(own, piecewise.fingerprint(text[::-1])) < 0.4
    assert piecewise.likeness(own, own) == 1
    assert piecewise.fingerprint(None) == piecewise.fingerprint("")


def test_texts_of_one_repeated_line_have_full_fingerprints():
    text, other = "The same line again and again.\n" * 800, "Another line, as often as that.\n" * 800
    own = piecewise.fingerprint(text)
    assert len(own.split(":")[1]) >= piecewise.PIECES / 2
    assert 0.8 < piecewise.likeness(own, piecewise.fingerprint(text[:9000] + "EDIT" + text[9000:])) < 1
    assert piecewise.likeness(own, piecewise.fingerprint(other)) < 0.4


def test_edit_distance_equals_the_table():
    def table(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        return row[-1]

    for a, b in (("", "abc"), ("abc", ""), ("kitten", "sitting"), ("abcabc", "bcabca"), ("aaaa", "aa"), ("x" * 70, "xy" * 40)):
        assert piecewise.edit_distance(a, b) == table(a, b)


def test_every_document_meets_the_next(spark):
    rows = [(i * 7 % 50, f"text {i * 7 % 50}") for i in range(50)] + [(50, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {row["id"]: (row["text"], row["next_text"]) for row in piecewise.with_following(docs).collect()}
    texts = {i: text or "" for i, text in rows}
    assert found == {i: (texts[i], texts[(i + 1) % 51]) for i in range(51)}
    assert piecewise.with_following(docs.limit(0)).isEmpty()
    assert piecewise.with_following(docs.union(docs)).count() == 102
    assert piecewise.half_replaced("abcde", "x") == "abcx"


def test_site_template_goes(spark):
    def page(body: str) -> str:
        return f"<html><head><title>t</title></head><body><div><span>Our shop</span></div>{body}<footer>&copy; us</footer></body></html>"

    bodies = ["<p>One &amp;\n two</p><p>Three<script>x('</p>')</script>", "<p>Four<br>five", "<section>S<b>i</b>x</section><div class='comments'>nice</div>"]
    rows = [(i, "https://a.example/x", page(body)) for i, body in enumerate(bodies)] + [(3, None, None), (4, "https://b.example", page("<article><h1>H</h1>t</article>aside")), (4, "u", "")]
    texts = sorted((row["page_id"], row["text"]) for row in templates.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect())
    assert texts == [(0, "One & two Three"), (1, "Four five"), (2, "Six"), (3, ""), (4, ""), (4, "Our shop H t aside")]  # one page of a host shows no template


def test_text_beside_an_article_stays_unless_it_recurs(spark):
    rows = [(i, "https://a.example/x", f"<body><div>Our shop</div><article>Card {i}</article><p>Story {i}</p><section>Call us</section></body>") for i in range(4)]
    texts = templates.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted(row["text"] for row in texts) == [f"Card {i} Story {i}" for i in range(4)]


def test_elements_beside_an_article_go_by_their_shape(spark):
    def page(i: int, body: str) -> str:
        links = "".join(f"<li><a href='{j}'>Item {i} {j}</a>" for j in range(1 + i))
        return f"<body><div class='latest'><b>Read {i}</b><ul>{links}</ul></div>{body}<div class='box'>Seen {i} times</div></body>"

    marked = [(i, "https://a.example/", page(i, f"<article><div class='box'>Story {i}</div></article>")) for i in range(4)]
    unmarked = [(i, "https://b.example/", f"<body><div>Shop</div><div>Story {i}</div></body>") for i in range(4, 8)]
    texts = templates.extract_main_text(spark.createDataFrame(marked + unmarked, "page_id long, url string, html string")).collect()
    assert {row["page_id"]: row["text"] for row in texts} == {i: f"Story {i}" for i in range(8)}


def test_copies_and_rare_elements_are_no_template(spark):
    copies = [(i, f"https://a.example/?from={i}", "<div>A story</div>") for i in range(4)] + [(i, None, f"<div>No address</div>{i}") for i in range(4, 8)]
    large = [(i, "https://b.example/", f"<div>Our shop</div><p>{i}</p>" + "<table><td>Sizes</table>" * (i < 104)) for i in range(100, 600)]
    texts = templates.extract_main_text(spark.createDataFrame(copies + large, "page_id long, url string, html string")).collect()
    expected = {i: "A story" if i < 4 else f"No address {i}" for i in range(8)} | {i: f"{i} Sizes" if i < 104 else str(i) for i in range(100, 600)}
    assert {row["page_id"]: row["text"] for row in texts} == expected
