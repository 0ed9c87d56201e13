"""Operators on single texts: secrets, personal data, languages, pieces and page records."""

import os
import random
import re
import string
import time

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from facturalake.llm import language_profiles, piece_rounds, secret_scan, surrogates, warc_derivatives

LONG = "the thing " * 3000


def texts(spark, rows):
    return spark.createDataFrame(list(enumerate(rows)), "doc_id bigint, text string")


# The credentials and persons below are made up for the tests.
def test_secret_shapes_and_novel_strings(spark):
    secret = "Zk8qPf2LwX9vTb4NrY7cHd3MgJ6s"
    rows = ['api_key = "abcdefghijkl"', "token: password: longvalue12345", "AKIA" + "Q7" * 8, "0123456789abcdef0 ü AKIA12", None, "",
            f"the credential for the build is {secret} and it expires", "the credential is environment_configuration_settings"]
    found = texts(spark, rows).select("doc_id", secret_scan.span_text(secret_scan.find_secrets(F.col("text"))).alias("s")).orderBy("doc_id").collect()
    at = rows[6].index(secret)
    assert [r.s for r in found] == ["assign:0:23", "", "access:0:20", "hex:0:17", "", "", f"novel:{at}:{at + len(secret)}", ""]


# The keys are random characters made up for the test.
def test_novel_strings_in_copies_lines_and_small_alphabets():
    rng = random.Random(5)
    drawn = lambda n, letters=string.ascii_letters + string.digits: "".join(rng.choices(letters, k=n))
    key, upper, lines = drawn(32), drawn(512, "0123456789ABCDEF"), [drawn(64) for _ in range(12)]
    cases = [(f"the credential is {key} and once more, the credential is {key} for all", [key, key]), (f"{key} is the password", [key]),
             (f"the credential is {upper} until May", [upper]), ("-----BEGIN PRIVATE KEY-----\n" + "\n".join(lines) + "\n-----END", lines),
             ("the environment_configuration_settings hold the password and get_user_authentication_handler asks for it", [])]
    for text, wanted in cases:
        assert [text[a:b] for a, _, b in secret_scan.novel_spans(text, [])] == wanted


def test_surrogates_keep_form_and_tell_entities_apart(spark):
    rows = ["Mail anna.k@shop1.example.com or ANNA.K@shop1.example.com, call +1 (017) 555-7713.", "4111 1111 1111 1111 from 10.20.30.40", "Version 3 is out.", None, "", LONG]
    out = texts(spark, rows).select("doc_id", surrogates.pseudonymise(F.col("text"), b"key").alias("d")).select("doc_id", "d.*").orderBy("doc_id").collect()
    mails = re.findall(r"\S+@\S+\.com", out[0].text)
    assert mails[0].lower() == mails[1].lower() != "anna.k@shop1.example.com"
    assert re.search(r"\+1 \(\d{3}\) \d{3}-\d{4}\.$", out[0].text) and "555-7713" not in out[0].text
    assert surrogates.luhn(out[1].text[:19]) and out[1].text[:19] != rows[1][:19]
    assert [r.text for r in out[2:]] == rows[2:] and [len(r.entities) for r in out] == [3, 2, 0, 0, 0, 0]
    numbers = {surrogates.surrogate("ssn", f"123-45-{n:04}", b"key") for n in range(5000)}
    assert len(numbers) == 5000


def test_short_names_always_change_and_stay_apart(spark):
    # Made-up names.
    names = ["Al", "El", "Jo", "Jan", "Ian", "Ana", "Eva", "Bo", "Al Jones", "Jo Li"]
    for n in range(200):
        found = [surrogates.surrogate("name", name, b"key %d" % n) for name in names]
        assert len(set(found)) == len(names) and all(a != b for a, b in zip(names, found, strict=True))
    rows = [("name", a, b) for a, b in zip(names, found, strict=True)]
    check = lambda rows: surrogates.collisions(spark.createDataFrame(rows, "kind string, entity string, surrogate string")).count()
    assert check(rows) == 0 and check([*rows, ("name", "Al", "Ed")]) == check([*rows, ("name", "Other", found[0])]) == 1


def test_surrogates_of_names():
    replaced = lambda text: surrogates.replace_entities(text, b"key", {})[0]
    out = replaced("Mr. John Paul Smith met Frau Dr. Anna van der Berg. Smith said that John left; Berg's car stayed.")
    m = re.fullmatch(r"Mr\. (\w+) (\w+) (\w+) met Frau Dr\. (\w+) van der (\w+)\. (\w+) said that (\w+) left; (\w+)'s car stayed\.", out)
    assert m and (m[6], m[7], m[8]) == (m[3], m[1], m[5]) and not {"John", "Paul", "Smith", "Anna", "Berg"} & set(m.groups())
    out = replaced("Yesterday John Smith and Mr. J. Smith called 555-123-4567. The New York Times wrote.")
    assert "Smith" not in out and "John" not in out and out.endswith("The New York Times wrote.") and out.startswith("Yesterday ")


def test_language_profiles_predict_held_out_texts(spark):
    samples = {"en": "the house and the garden were quiet that evening", "de": "das Haus und der Garten waren an diesem Abend ruhig",
               "fr": "la maison et le jardin étaient calmes ce soir là"}
    rows = [(i, " ".join(words.split()[i % 4 :]), lang) for i in range(40) for lang, words in samples.items()]
    profiles = language_profiles.learn_profiles(spark.createDataFrame([*rows, (99, None, "en"), (98, "x", None)], "doc_id bigint, text string, lang string"))
    asked = ["the garden was quiet", "der Abend im Garten", "le soir dans la maison", None, "", "12 34 !!", LONG]
    found = [r.p for r in texts(spark, asked).select("doc_id", language_profiles.identify(F.col("text"), profiles).alias("p")).orderBy("doc_id").collect()]
    assert [p.lang for p in found] == ["en", "de", "fr", "und", "und", "und", "en"] and all(0 <= p.score <= 1 for p in found)
    nothing = language_profiles.learn_profiles(spark.createDataFrame([], "doc_id bigint, text string, lang string"))
    assert texts(spark, ["a text"]).select(language_profiles.identify(F.col("text"), nothing).alias("p")).first().p.lang == "und"


def test_short_texts_have_a_language_and_stay_in_the_corpus(spark):
    samples = {"en": "this is a house and all rights are reserved", "fr": "la maison est à côté avec un jardin"}
    rows = [(i, text, lang) for i in range(20) for lang, text in samples.items()]
    short = ["x", "A.", "12 à 34", "This.", "Zyx.", "12.", "Это русский текст о погоде и природе. " * 20]
    docs = spark.createDataFrame([*rows, *[(100 + i, t, None) for i, t in enumerate(short)]], "doc_id bigint, text string, lang string")
    found = texts(spark, short).select("doc_id", language_profiles.identify(F.col("text"), language_profiles.learn_profiles(docs)).alias("p")).orderBy("doc_id").collect()
    assert [r.p.lang == "und" for r in found] == [False] * 5 + [True, False] and found[2].p.lang == "fr"
    kept = {r.text for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()}
    assert kept == {*samples.values(), *short[:5]}


def test_pieces_equal_the_library(spark):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = [None, "", " ", "a  b\n\tc ", "<s> ▁x <0x41>", "中文字 😀 é \x00", "aaaa" * 500, "ththe" * 300, LONG, "Naïve café, 1234.5!"]
    ids = piece_rounds.encode(F.col("text"), path)
    out = texts(spark, rows).select("doc_id", ids.alias("ids"), piece_rounds.decode(ids, path).alias("back")).orderBy("doc_id").collect()
    for row, text in zip(out, rows, strict=True):
        assert row.ids == library.encode(text or "") and row.back == library.decode(library.encode(text or ""))


def test_page_records_link_to_their_response(spark):
    page = "<html lang=en><head><title>A &amp; B</title></head><body><script>x()</script><p>One<p>Two &eacute; <a href='/n'>next</a></body></html>"
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nX-Note: kept\r\n\r\n" + page.encode()
    rows = [("<urn:1>", "http://a/", "2025-01-01T00:00:00Z", bytearray(block)), ("<urn:2>", None, None, None)]
    out = warc_derivatives.derive_records(spark.createDataFrame(rows, "record_id string, target_uri string, date string, block binary")).collect()
    found = {(r.response_id, r.warc_type): r for r in out}
    assert len(out) == len(found) == 4 and found["<urn:1>", "conversion"].block == "One\nTwo é next"
    assert all(x in found["<urn:1>", "metadata"].block for x in ('"X-Note", "kept"', '"title": "A & B"', '"url": "/n"'))
    for (source, _), r in found.items():
        head, _, body = r.record.partition("\r\n\r\n")
        assert f"WARC-Refers-To: {source}" in head and f"Content-Length: {len(body.encode())}" in head and body == r.block


@pytest.mark.parametrize("operator", [lambda c: secret_scan.find_secrets(c), lambda c: surrogates.pseudonymise(c, b"key")])
def test_empty_tables(spark, operator):
    assert texts(spark, []).select(operator(F.col("text"))).count() == 0


# Made-up passwords and broken pages.
def test_long_texts_take_time_in_proportion():
    lines = "password = abcdefghijklmnop\n" * 40_000
    known = secret_scan.shape_spans(lines)
    started = time.monotonic()
    assert len(known) == 40_000 and secret_scan.novel_spans(lines, known) == []
    for opened in ("<script ", "<!--", "<title>", "<a ", '<a href="', "<p ", "<html "):
        page = "Text. " + opened * 100_000
        assert warc_derivatives.page_text(page).startswith("Text.")
        warc_derivatives.page_facts(page)
    assert time.monotonic() - started < 60  # hours, if every tag or password looked through all the others


def test_pages_keep_what_unclosed_tags_hold():
    page = "<title>A &amp; B</title ><html lang='es'><p>one<script>x</script >two<!-- c --><b>three</b><!-- four <a href=/x>five</a> <img alt=1><img src='y z'"
    assert warc_derivatives.page_text(page) == "A & B\none two threefive <img src='y z'"
    assert warc_derivatives.page_facts(page) == {"title": "A & B", "language": "es", "links": [{"tag": "a", "url": "/x"}, {"tag": "img", "url": "y z"}]}
