import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from orbitlake.llm import fingerprints, mixing, page_text, pieces, quality, surrogates, toxicity, url_filter
from tests.llm.rows import SCHEMA, odd_rows, prose


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA)


def test_token_ids_equal_the_library(spark, odd):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    rng = random.Random(3)
    texts = ["", " ", "  a", "a   b", " " * 40 + "x", "中文文本 日本語", "<s> <0x0A>\x00", "def f(x):\n        return x", "e" * 400, "😀é\t"]
    texts += ["".join(rng.choice("aeiou thnrs  ABé-,.\n") for _ in range(rng.randint(0, 90))) for _ in range(400)]
    ids, offsets = (vocabulary := pieces.Vocabulary(pieces.default_model())).encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:], strict=False)] == library.encode(texts)
    assert vocabulary.decode(ids, offsets).to_pylist() == texts
    found = pieces.encoded(odd)
    assert found.columns == [*odd.columns, "token_ids", "n_tokens", "decoded"]
    assert all(r.decoded == (r.text or "") and len(r.token_ids) == r.n_tokens for r in found.collect())


def test_mix_meets_every_budget(spark, odd):
    rows = [(k, " ".join(prose(k, 5 + k % 40)), ["a", "b", None, "d"][k % 4 if k % 3 else 0]) for k in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.source_mixture(docs).collect()
    sizes = {k: len(t.split()) for k, t, _ in rows}
    assert {r.doc_id: r["size"] for r in found} == sizes
    by_source = {s: [r for r in found if rows[r.doc_id][2] == s] for s in ("a", "b", "d", None)}
    total, level = 1.5 * sum(sizes.values()), 0.0
    full = {s: 2.0 * sum(r["size"] for r in g) for s, g in by_source.items()}
    weight = {"a": 3, "b": 1, "d": 2, None: 3}
    for _ in range(5):  # share the rest among the sources that are not full
        capped = [s for s in full if full[s] <= weight[s] * level]
        level = (total - sum(full[s] for s in capped)) / (sum(weight.values()) - sum(weight[s] for s in capped))
    for source, group in by_source.items():
        assert group[0].target == pytest.approx(min(full[source], weight[source] * level))
        assert abs(sum(r.taken for r in group) - group[0].target) <= 1
    assert all(0 <= r.taken <= 2 * r["size"] for r in found)
    assert sorted(found) == sorted(mixing.source_mixture(docs.repartition(5)).collect())
    mixed = mixing.mixed_documents(docs).collect()
    assert sum(len(r.text.split()) for r in mixed) == sum(r.taken for r in found)
    assert mixing.source_mixture(odd).count() == len(odd_rows())
    assert mixing.source_mixture(docs.limit(0)).count() == 0


def test_fingerprints_see_edits(spark, odd):
    rows = sorted(((r[0], r[1] or "") for r in odd_rows()), key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    found = fingerprints.edit_fingerprints(odd).collect()
    wanted = []
    for (doc_id, text), (_, following) in zip(rows, rows[1:] + rows[:1], strict=True):
        edited = text[: len(text) - len(text) // 4] + following[: len(text) // 4]
        wanted.append((doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest()))
    assert sorted(map(str, wanted)) == sorted(str((r.doc_id, r.n_chars, r.edited_sha256)) for r in found)
    texts = ["a b c\nd e f", "a b c\nd e f", "a b c\nd e g", "a b c \nd e f", ""]
    prints, trees = fingerprints.fingerprints(pa.array(texts))
    assert prints[0] == prints[1] and len(set(prints)) == 4
    first = fingerprints.fingerprints(pa.array(texts[:1] * 5))[1]
    alike = fingerprints.likeness(first, trees)
    assert alike[0] == alike[1] == 1.0 and alike[4] == 0.0 and 0 < alike[2] < 1
    long_text = {r.doc_id: r for r in found}[7]
    assert long_text.near_edited > 0.6 > 0.2 > long_text.near_next


def test_trees_locate_edits(spark):
    rng = random.Random(5)
    pairs = [("", ""), (None, "a\nb"), ("a\nb", None), ("a\na\nb", "b\na"), ("same\n\ntext\n", "same\n\ntext\n")]
    for k in range(60):
        lines = [" ".join(prose(rng.randrange(40), 1 + n % 9)) + "\n" for n in range(rng.randrange(1, 80))]
        edited = list(lines)
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(edited) + 1)
            edited[at : at + rng.randrange(2)] = [f"new {k} {at}\n"] * rng.randrange(3)
        pairs.append(("".join(lines), "".join(edited)))
    rows = spark.createDataFrame([(k, a, b, "x") for k, (a, b) in enumerate(pairs)], "id int, before string, after string, added_lines string")

    def counted(text):
        return Counter((text or "").splitlines(keepends=True))

    for r in fingerprints.with_edits(rows).collect():
        a, b = pairs[r.id]
        for text, found, gone in ((a, r.removed_lines, counted(a) - counted(b)), (b, r.added_lines, counted(b) - counted(a))):
            lines = (text or "").splitlines(keepends=True)
            got = Counter(lines[n] for n in found)
            # A line may have moved between a section that changed and one that did not.
            assert got == gone or (gone <= got and len(set(lines)) < len(lines)), (r.id, got, gone)
    assert fingerprints.with_edits(rows.limit(0)).count() == 0
    assert fingerprints.edit_fingerprints(rows.selectExpr("id doc_id", "before text").limit(0)).count() == 0


def test_toxicity_finds_unseen_compounds(spark, odd):
    # The insults are invented for the test.
    rng = random.Random(2)
    endings = [a + b for a in "bdgklm" for b in ("an", "er", "ol", "is")]
    rows, labels = [], []
    for k in range(900):
        words, toxic = prose(k, rng.randint(5, 60)), k % 4 == 0
        if toxic:
            words.insert(rng.randrange(len(words)), "zwxurq" + rng.choice(endings))
        rows.append((k, " ".join(words), None, None, None))
        labels.append((k, int(toxic)))
    docs = spark.createDataFrame(rows, SCHEMA)
    known = spark.createDataFrame(labels, "doc_id long, toxic int")
    found = [r for r in toxicity.toxicity(docs.union(odd), known).collect()]
    unseen = [r for r in found if r.held_out and r.doc_id is not None and r.doc_id > 10]
    assert len(unseen) > 100
    assert np.mean([r.predicted == (r.doc_id % 4 == 0) for r in unseen]) > 0.95
    assert all(0 <= r.score <= 1 for r in found) and len(found) == len(rows) + len(odd_rows())
    assert {r.predicted for r in toxicity.toxicity(odd, known.limit(0)).collect()} == {0}


def test_quality_learns_without_labels(spark, odd):
    good = [(k, " ".join(prose(k, 60)) + ".", None, None, None) for k in range(300)]
    signs = [(1000 + k, " ".join(w + "$$$" for w in prose(k, 60)), None, None, None) for k in range(20)]
    again = [(2000 + k, " ".join(w for w in prose(k, 8) for _ in range(9)), None, None, None) for k in range(20)]
    found = quality.quality(spark.createDataFrame(good + signs + again, SCHEMA)).collect()
    assert all(r.good == (r.doc_id < 1000) for r in found)
    assert quality.quality(odd).count() == len(odd_rows())
    assert quality.quality(odd.limit(0)).count() == 0


def test_page_text_keeps_the_article_alone(spark):
    page = (
        "<html><head><title>T</title><script>var a='<p>no</p>'</script></head><body><nav><ul><li><a href='/'>Home</a></li></ul></nav>"
        "<div class='cookie-notice'>We use cookies on this site</div><main><h1>Head &amp; line</h1><p>First  paragraph\nwith <b>bold</b> words, "
        "long enough to be content.<p>Short.</p><div class='ad'>Buy this now</div><ul><li>one<li>two</ul><form>Name <input></form></main>"
        "<aside>Other stories</aside><div id='comments'><p>A reader wrote a long comment about the article here.</p></div>"
        "<footer>&copy; us</footer></body></html>"
    )
    text = "Head & line\nFirst paragraph with bold words, long enough to be content.\nShort.\none\ntwo"
    assert page_text.main_text(page) == text
    assert page_text.main_text(page[: page.index("</main>") + 4]) == text
    assert [page_text.main_text(x) for x in (None, "", "<p>", "plain words")] == ["", "", "", "plain words"]
    pages = spark.createDataFrame([(1, None, page), (2, "u", None)], "page_id long, url string, html string")
    assert {r.page_id: r.n_chars for r in page_texts(pages)} == {1: len(text), 2: 0}


def test_page_text_keeps_what_stands_beside_the_body():
    long = "<p>" + "A paragraph of the body, with many words. " * 20 + "</p>"
    inner = f"<h1>Title</h1><p>Lead</p><div class='body'>{long}{long}</div><p>End</p>"
    menu = "<div><a href='/'>Home</a></div><div><a href='/n'>News</a></div>"
    for tag in ("article", "main", "div"):
        lines = page_text.main_text(f"<body>{menu}<{tag}>{inner}</{tag}></body>").split("\n")
        assert [*lines[:2], len(lines), lines[-1]] == ["Title", "Lead", 5, "End"]
    assert page_text.main_text(f"<body>{menu}<h1>Title</h1><article>{long}{long}</article></body>").count("Title") == 1


def test_page_text_survives_marked_wrappers():
    body = "<h1>Title</h1>" + "<p>A paragraph of the article, with many words in it.</p>" * 3
    text = "\n".join(["Title"] + ["A paragraph of the article, with many words in it."] * 3)
    rest = "<div class='sidebar'>Other stories</div><div id='comments'><article>" + "A reader wrote a lot. " * 40 + "</article></div>"
    menu = "<nav><a href='/'>Home</a></nav>"
    for start, end in (
        ("<div class='has-sidebar'>", "</div>"),
        ("<div class='share-enabled'>", "</div>"),
        ("<div class='sidebar share'>", "</div>"),
        ("<form>", "</form>"),
        ("<aside>", "</aside>"),
    ):
        for inner in (f"<article>{body}</article>", f"<main>{body}</main>", f"<div>{body}</div>")[: 2 if "aside" in start else 3]:
            assert page_text.main_text(f"<body>{start}{menu}{inner}{rest}{end}<footer>Us</footer></body>") == text
            assert page_text.main_text(f"<body>{menu}{start}{inner}{end}{rest}</body>") == text
    assert page_text.main_text(f"<head><title>T</title><body><article>{body}</article>") == text
    assert page_text.main_text(f"<body>{menu}<footer>Us</footer></body>") == ""


def page_texts(pages):
    return page_text.page_texts(pages).collect()


def test_surrogates_keep_kind_and_tell_apart():
    # All personal data here are made up for the test.
    key = b"k"
    text = 'Mrs Vera Lund, vera.lund@mail.example.com, +1 (017) 555-7713, 10.2.3.4, token = "%s". Lund, 4532015112830366' % ("ab12" * 10)
    found, count = surrogates.replaced(text, key)
    assert count == 7 and surrogates.replaced(text, key)[0] == found
    for own in ("Vera", "Lund", "vera.lund", "555-7713", "10.2.3.4", "ab12ab12", "4532015112830366"):
        assert own not in found
    last_name = found.split(",")[0].split()[-1]
    assert found.count(last_name) == 2 and found.startswith("Mrs ") and found.split()[1].endswith("a,"[0])
    cards = [f"{k:013d}" for k in range(2000)]
    swapped = [surrogates.surrogate("card", c, key) for c in cards]
    assert len(set(swapped)) == len(cards) and all(a != b for a, b in zip(cards, swapped, strict=True))
    assert all(surrogates.luhn(a) == surrogates.luhn(b) for a, b in zip(cards, swapped, strict=True))
    names = [a + b + "n" for a in "BCDFGHJKL" for b in "aeiou"]
    assert len({surrogates.surrogate("name", n, key) for n in names}) == len(names)


# Made up for the tests, like all personal data here.
ENTITIES = {
    "email": ["a.b@example.com", "josé@example.com", "info@österreich.example", "иван@пример.рф"],
    "secret": ["ab12" * 8, "AB12" * 8, "AKIA" + "Q7" * 8, "sk-" + "x_y9" * 4, "ghp_" + "z" * 16, "xoxb-" + "1a" * 8],
    "ip": ["10.2.3.4", "255.255.255.255"],
    "phone": ["+1 (017) 555-7713", "+49 (30)      12 34 56", "(017) 555-7713", "555-7713", "+٤٩ ٣٠ ١٢ ٣٤ ٥٦"],
    "iban": ["GB82 WEST 1234 5698 7654 32", "GB82 WEST ABCD"],
    "card": ["4532 0151 1283 0366"],
    "national_id": ["078-05-1120"],
    "name": ["Mrs Lund", "Señora Núñez", "Господин Иванов", "Dr. Özil"],
}


def test_surrogates_reach_texts_with_a_single_entity(spark):
    kinds = [(kind, value) for kind, values in ENTITIES.items() for value in values]
    assert set(ENTITIES) == set(surrogates._PATTERNS)
    docs = spark.createDataFrame([(k, f"so {value} it") for k, (_, value) in enumerate(kinds)], "doc_id long, text string")
    found = {r.doc_id: r for r in surrogates.with_surrogates(docs, "k").collect()}
    missed = [value for k, (_, value) in enumerate(kinds) if found[k].n_entities != 1 or value in found[k].text]
    assert missed == []


def test_surrogates_replace_whole_entities():
    # Each text with the parts that must go; all made up for the test.
    for text, own in {
        "Señor Juan Carlos García López": ["Juan", "Carlos", "García", "López"],
        "Herr Ludwig van Beethoven": ["Ludwig", "Beethoven"],
        "Señora Ana de la Cruz y Vega": ["Ana", "Cruz", "Vega"],
        "Herr von der Heide": ["Heide"],
        "Frau Dr. Weber": ["Weber"],
        "Mr John F. Marlow": ["John", "F.", "Marlow"],
        "key " + "0a1b" * 100: ["0a1b0a1b"],
        "key sk-" + "Zx9_" * 100: ["Zx9_Zx9_"],
        "+33 1 23 45 67 89": ["1 23", "45 67", "89"],
        "+33 (0)1 23 45 67 89": ["1 23", "45 67", "89"],
        "+358 9 12 34 56 78 90": ["9 12", "34 56", "78 90"],
        "+46 8 123 456 78": ["8 123", "456", "78"],
    }.items():
        found, count = surrogates.replaced(f"so {text}, it", b"k")
        assert count == 1 and len(found) == len(text) + 7 and not [part for part in own if part in found], text
    text = "Herr Ludwig van Brink kam. Beethoven van Brink, Mrs Lund and Mr Dahl de facto"
    found, _ = surrogates.replaced(text, b"k")
    assert found.count(" van ") == 2 and found.endswith(" de facto") and "Brink" not in found
    assert surrogates.replaced("+1 2 3 and 4 +5 6", b"k")[1] == 0
    assert surrogates.replaced("+1 (017) 555-7713 4532015112830366", b"k")[1] == 2


def test_surrogates_leave_ordinary_numbers_and_titles_alone():
    for text in (
        "800-1200 people", "pages 100-1500", "pages 115-1342", "ISBN 978-0-306-40615-7", "ISBN 9780306406157", "at 1700000000000 ms",
        "a Sr Software Engineer", "a Sr. Data Analyst",
    ):
        assert surrogates.replaced(text, b"k") == (text, 0)
    # Cards of every issuer's length; the numbers are made up for the test.
    for card in ("4222222222222", "378282246310005", "30569309025904", "9807915762804490"):
        found, count = surrogates.replaced(card, b"k")
        assert count == 1 and found != card and surrogates.plausible("card", found)


def test_surrogates_follow_a_name_in_any_case():
    found, count = surrogates.replaced("Mr Vera LUND and Lund, LUND's; Mrs Brown saw BROWN and a brown fox", b"k")
    assert count == 5 and "lund" not in found.lower() and found.endswith("a brown fox")
    first, second, third = (found.split()[k].strip(",;") for k in (2, 4, 5))
    assert first == second.upper() == third.removesuffix("'s") and second.istitle()


def test_surrogates_need_a_key(odd):
    for key in (None, ""):
        with pytest.raises(ValueError, match="key"):
            surrogates.with_surrogates(odd, key)
    assert surrogates.with_surrogates(odd.limit(0), "k").count() == 0


def test_surrogates_leave_other_text_alone(odd):
    rows = surrogates.with_surrogates(odd, "k").collect()
    assert sorted(map(str, (r.text for r in rows))) == sorted(str(r[1]) for r in odd_rows())
    assert {r.n_entities for r in rows} == {0}


def test_url_rules_and_trees(spark):
    urls = ["https://a.example.org/es/1", "http://example.org/en/12", "http://EXAMPLE.org/x", "http://b.com/fr/?q=1", "http://xorg/", None, "no scheme", "http://org", "http://c.com/de/#a"]
    made = [f"https://h{k}.com/{'de' if k % 2 else 'fr'}/{'9' * (k % 2 * 12)}a" for k in range(200)]
    made += [f"https://h{k}.net/en/{'9' * (k % 2 * 12)}a" for k in range(100)]
    pages = spark.createDataFrame(list(enumerate(urls + made)), "page_id long, url string")
    found = {r.page_id: r for r in url_filter.url_verdicts(pages).collect()}
    assert len(found) == len(urls + made)
    rules = ["example.org/es/", "example.org/en/1", "org/", "com/fr/", None, None, None, None, "com/de/"]
    assert [found[k].rule for k in range(len(urls))] == rules
    assert [found[k].verdict for k in (0, 1, 2, 3, 8)] == ["block", "block", "allow", "allow", "block"]
    assert (found[2].host, found[3].path, found[5].host, found[7].path) == ("example.org", "/fr/", "", "")
    learned = [found[len(urls) + 200 + k].verdict == ("block" if k % 2 else "allow") for k in range(100)]
    assert np.mean(learned) > 0.9
    assert url_filter.url_verdicts(pages.limit(0)).count() == 0


def test_url_entropy_covers_the_whole_host(spark):
    hosts = ["", "a", "abab", "a" * 64 + ".com", "a" * 64 + "q7x2kz9w.com", "é😀é.org"]
    rows = spark.createDataFrame([(h,) for h in hosts], "host string")
    found = {r.host: r.bits for r in rows.select("host", url_filter._entropy(rows.host).alias("bits")).collect()}
    for host in hosts:
        shares = [host.count(c) / len(host) for c in set(host)]
        assert found[host] == pytest.approx(-sum(p * np.log2(p) for p in shares), abs=1e-9)
    lexical = url_filter._lexical(rows.selectExpr("host", "host url", "'' path")).collect()
    assert {r.host: r.entropy for r in lexical} == found


def test_pipeline_stages_hand_on_documents(spark, tmp_path):
    import corpus_pipeline

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    found = corpus_pipeline.run(spark, folder)
    assert {"doc_id", "text", "token_ids"} <= set(found.columns)
    assert found.where("n_tokens != size(token_ids)").count() == 0 < found.count()
