"""The text operators against plain-Python readings of the same texts, on generated documents and on
odd rows made up for these tests."""

from __future__ import annotations

import os
import re
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dutyflow.llm import byte_pairs, main_text, packing, personal_data, quality, repeated_passages
from dutyflow.sources.tables import read_table

P = "the committee agreed that all members should meet again on the second of May "  # over 50 bytes
# Made-up texts, with invented personal data.
ODD = [
    (1, None), (2, ""), (3, " \n\t "), (4, P), (5, "x" + P + "y" + P), (6, P), (7, "é" * 60), (8, "é" * 40 + "ab"), (9, P[:49]),
    (10, P[:49]), (11, "a" * 5000), (12, "a" * 70), (13, "call +1 (555) 010-9999, 4111 1111 1111 1111; a.b@c.d.e"),
    (14, "1.2.3.4.5.6.7.8 300.1.1.1 4111-1111-1111-1112 x@@y.z a@b.c@d.e"), (15, "<|endoftext|> it's  12  ok　\n\n z"),
    (16, "no no no no\nno no no no\n\n\nno no no no"), (17, "one two three one two three " * 20), (18, "\U0001f600 a@b.co \x85 \x1c x\x0by"),
]


@pytest.fixture(scope="module")
def docs(spark, mid_dir):
    odd = spark.createDataFrame(ODD, "doc_id long, text string").withColumn("doc_id", F.col("doc_id") + 10_000_000)
    return read_table(spark, mid_dir, "documents").select("doc_id", "text").union(odd).checkpoint()


@pytest.fixture(scope="module")
def texts(docs):
    return {row.doc_id: row.text or "" for row in docs.collect()}


def test_passages_of_earlier_documents_are_removed(docs, texts):
    first, want = {}, {}
    for doc in sorted(texts):
        data = texts[doc].encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 49):
            if first.setdefault(data[at : at + 50], doc) < doc:
                gone[at : at + 50] = b"\1" * 50
        left = bytes(b for b, g in zip(data, gone) if not g)
        want[doc] = (len(data), sum(gone), len(re.findall(b"\1+", gone)), left)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.left)) for r in repeated_passages.drop_repeated_passages(docs).collect()}
    assert got == want


def test_passages_that_differ_in_a_few_bytes_stay(spark):
    rest = " was shipped to the port on 12xxxx"
    rows = [(1, f"item-noaaaaaaaa0{rest}"), (2, f"item-nocsaa1caaz{rest}"), (3, f"item-noaaaaaaaa0{rest}")]
    got = repeated_passages.drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_removed for r in got} == {1: 0, 2: 0, 3: 50}


def test_passages_do_not_depend_on_groups_and_common_samples(docs):
    usual = repeated_passages.drop_repeated_passages(docs)
    split = repeated_passages.drop_repeated_passages(docs, group_bytes=200_000, common=3)
    assert usual.where("n_removed > 0").count() > 0
    assert usual.exceptAll(split).count() == split.exceptAll(usual).count() == 0


def test_passages_with_repeated_and_missing_ids(spark):
    rows = spark.createDataFrame([(1, P, 1), (1, P, 2), (None, P, 3), (2, P + "!", 4)], "doc_id long, text string, id int")
    got = repeated_passages.drop_repeated_passages(rows).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in got) == [(0, 0), (1, 0), (1, 0), (2, len(P))]
    assert repeated_passages.drop_repeated_passages(rows.limit(0)).count() == 0


def test_byte_pairs_match_the_tokenizers_library(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    for row in byte_pairs.token_digests(docs, path).collect():
        ids = tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        want = len(ids), sha256(",".join(map(str, ids)).encode()).hexdigest(), sha256(decoded.encode()).hexdigest()
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == want, row.doc_id


def test_quality_counts(docs, texts):
    for row in quality.judge(quality.measure(docs.select("doc_id", F.lit("en").alias("lang"), F.coalesce("text", F.lit("")).alias("text")))).collect():
        text = texts[row.doc_id]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = list(zip(words, words[1:], words[2:]))
        often = {w for w, n in Counter(windows).items() if n > 1}
        repeated = {i + k for i, w in enumerate(windows) if w in often for k in range(3)}
        want = len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want, row.doc_id


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def digits(match: str) -> str:
    return re.sub("[^0-9]", "", match)


BASE = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
}


def test_personal_data_spans(docs, texts):
    found = personal_data.with_spans(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    for row in found.collect():
        want = sorted(
            (m.start(), order, m.end(), kind)
            for order, (kind, (pattern, counts)) in enumerate(BASE.items())
            for m in re.finditer(pattern, texts[row.doc_id])
            if counts(m[0])
        )
        assert [tuple(s) for s in row.spans if s.order < len(BASE)] == want, row.doc_id


def test_packed_sequences_hold_every_token_once(docs, texts):
    from zlib import crc32

    import numpy as np

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    pieces = packing.pack_documents(docs.repartition(3), path).toPandas()
    for doc, own in pieces.sort_values("start").groupby("doc_id"):
        ids = np.array([*tokenizer.encode(texts[doc], add_special_tokens=False).ids, 1], "<u4")
        assert list(own.start) == [0, *own.length.cumsum()[:-1]] and own.length.sum() == len(ids)
        for piece in own.itertuples():
            assert crc32(ids[piece.start : piece.start + piece.length].tobytes()) == piece.ids_crc32
            assert piece.doc_tokens == len(ids)
    assert set(pieces.doc_id) == set(texts)
    padding = 0
    for _, held in pieces.sort_values("offset").groupby("sequence_id"):
        assert list(held.offset) == [0, *held.length.cumsum()[:-1]]
        total = int(held.length.sum())
        assert total <= 2048
        padding += 0 if total & (total - 1) == 0 else 2048 - total
    assert padding == 0


def test_columns_with_clashing_names_survive(spark):
    rows = spark.createDataFrame([(1, P * 9, 1, 2, 3), (2, None, None, None, None)], "doc_id long, text string, words int, row int, kept int")
    assert quality.keep_good_documents(rows).columns == rows.columns
    masked = personal_data.mask_personal_data(rows.withColumn("text", F.lit("to a@b.co now")))
    assert {r.text for r in masked.collect()} == {"to <EMAIL> now"} and masked.columns == rows.columns


PAGE = """<html><head><title>T</title><style>p {}</style></head><body><nav><a href=/>Home</a> <a href=/x>More</a></nav>
<div class=content><h1>A  title</h1><p>First, a paragraph &amp; some words, long enough to count as text.<script>var x;</script>
<p>Second paragraph, with a <a href=/y>link</a>, and more.</div>
<div class=comments><p>Nice article, thanks, really, a lot of words here too.</div><footer>Imprint</footer></body></html>"""


def test_main_text(spark):
    pages = spark.createDataFrame([(1, PAGE, "x"), (2, None, "y"), (3, "", "z"), (4, "plain <b>te</b>xt", "")], "page_id int, html string, n_chars string")
    got = {r.page_id: r.text for r in main_text.extract_main_text(pages).collect()}
    article = "A title First, a paragraph & some words, long enough to count as text. Second paragraph, with a link, and more."
    assert got == {1: article, 2: "", 3: "", 4: "plain text"}


def test_long_articles_keep_what_stands_beside_their_body():
    body = "<p>A paragraph of the body, with commas, and enough words to count as text, as it should.</p>" * 40
    rest = "<h1>The title</h1><p>The lead.</p><div>{}</div><section><h2>Notes</h2><p>A short note.</p></section>"
    for page in ("<article>{}</article>", "<main>{}</main>", "<div>{}<p><a href=/>Read more.</a></p></div>"):
        text = main_text.main_text(page.format(rest.format(body)))
        assert text.startswith("The title The lead. A paragraph") and text.endswith("should. Notes A short note.")


def test_names_that_only_mention_furniture_keep_the_article():
    body = "<p>A paragraph of the body, with commas, and enough words to count as text, as it should.</p>" * 5
    aside = "<div class='widget sidebar-left'><p>Something else, to be read another time, perhaps.</p></div>"
    for name in ("overflow-hidden", "no-sidebar", "content with-sidebar", "page sidebar"):
        for wrapped in (body, f"<article>{body}</article>"):
            text = main_text.main_text(f"<div class='{name}'>{wrapped}</div>{aside}<p>Copyright of the page.</p>")
            assert text.count("A paragraph") == 5 and "Something else" not in text, name
    halves = f"<div class=widget>{body}</div><div class=related>{body}</div><p>Copyright of the page.</p>"
    assert "A paragraph" in main_text.main_text(halves)
    # made-up comments, longer than the article
    comments = f"<ol class=comment-list><li><article><p>{'I agree, as always, with all of it. ' * 99}</p></article></li></ol>"
    assert "I agree" not in main_text.main_text(f"<div>{body}</div>{comments}")


def test_book_length_texts_are_kept(spark):
    book = " ".join(f"the item{i}" for i in range(60_000))
    assert quality.keep_good_documents(spark.createDataFrame([(1, book), (2, "too short")], "doc_id long, text string")).count() == 1


def test_pages_that_break_the_usual_order_keep_their_article():
    body = "<p>A paragraph of the body, with commas, and enough words to count as text, as it should.</p>" * 5
    links = "<ul><li><a href=/1>The first source</a></li><li><a href=/2>The second source</a></li></ul>"
    text = " ".join(["A paragraph of the body, with commas, and enough words to count as text, as it should."] * 5)
    head = "<!doctype html><html><head><title>A title</title><meta charset=utf-8>"
    for page in (
        f"{head}<body>{body}", f"{head}{body}", f"{head}</head><body><form action=/ id=aspnetForm>{body}</form>",
        f"{head}</head><body><svg/><article>{body}</article>", f"{head}</head><article><iframe src=x />{body}</article>",
    ):
        assert main_text.main_text(page) == text, page
    assert main_text.main_text(f"<article>{body}{links}</article>") == f"{text} The first source The second source"
    assert main_text.main_text(f"<div>{body}{links}</div>") == text
    assert "Your name" not in main_text.main_text(f"<article>{body}</article><form><label>Your name</label><input></form>")


def test_quality_verdicts(spark):
    """Made-up texts that each break one rule, or none."""
    prose = " ".join(f"the item{i} of things{i}" for i in range(40))
    russian = " ".join(f"слово{i} и дело{i}" for i in range(40))
    given = {
        "clean": (prose, "en", []), "russian": (russian, "ru", []), "unknown language": (russian, None, []),
        "no function words": (" ".join(f"item{i}" for i in range(80)), "en", ["few_stop_words"]),
        "short": ("the ending of everything", "en", ["too_short"]), "symbols": (prose.replace("things", "<#>"), "en", ["symbols"]),
        "lines": ("\n".join([prose] + ["the end"] * 9), "en", ["repeated_lines"]),
        "phrases": ("the things of another list " * 30 + prose[:99], "en", ["repeated_phrases"]),
    }
    rows = spark.createDataFrame([(name, text, lang) for name, (text, lang, _) in given.items()], "name string, text string, lang string")
    assert {r.name: r.broken_rules for r in quality.judge(quality.measure(rows)).collect()} == {n: broken for n, (_, _, broken) in given.items()}
    assert {r.name for r in quality.keep_good_documents(rows).collect()} == {"clean", "russian", "unknown language"}
