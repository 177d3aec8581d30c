"""Language, toxicity, quality, personal data, benchmarks, pages and mixing on small made-up rows."""

from __future__ import annotations

import random
import re
import time
from math import isqrt

import pytest
from pyspark.sql import functions as F

from absentia.llm import language, quality, toxicity
from absentia.llm.decontaminate import contamination
from absentia.llm.mixing import golden_point, mix_sources
from absentia.llm.page_text import extract_text, main_text
from absentia.llm.personal_data import find_personal_data, joined, redact


def test_personal_data_is_found_and_checked(spark):
    # Made-up addresses and numbers for the test.
    text = ("😀 a@b.co x_d@e.f.g 1.2.3.4 999.1.1.1; 4539 1488 0343 6467, 4539148803436468; +1 (234) 567-8901; "
            "GB82 WEST 1234 5698 7654 32; 123-45-6789; ssn 123-45-6789")
    rows = find_personal_data(spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id int, text string"))
    found = {r["doc_id"]: r["s"] for r in rows.select("doc_id", joined(rows["spans"]).alias("s")).collect()}
    spans = [(k, text[int(a):int(b)]) for k, a, b in (s.split(":") for s in found[1].split(","))]
    assert spans == [("email", "a@b.co"), ("email", "x_d@e.f.g"), ("ip", "1.2.3.4"), ("card", "4539 1488 0343 6467"),
                     ("phone", "+1 (234) 567-8901"), ("iban", "GB82 WEST 1234 5698 7654 32"),
                     ("national_id", "123-45-6789")]
    assert found[2] == found[3] == ""
    clean = {r["doc_id"]: r["text"] for r in redact(rows).collect()}
    assert clean[1].startswith("😀 [EMAIL] [EMAIL] [IP] 999.1.1.1; [CARD], 4539148803436468; [PHONE]") and clean[2] is None


def test_account_numbers_end_at_their_country_s_length(spark):
    # Made-up accounts, as in the public examples of the format.
    numbers = ["ES91 2100 0418 4502 0005 1332", "AT611904300234573201", "NO93 8601 1117 947", "GB82WEST12345698765432"]
    text = "; ".join(f"IBAN {n} BIC ABCDESMM" for n in numbers) + "; ES92 2100 0418 4502 0005 1332; AT6119043002345732011"
    row = find_personal_data(spark.createDataFrame([(text,)], "text string")).first()
    assert [text[s["start"]:s["end"]] for s in row["spans"] if s["kind"] == "iban"] == numbers


def test_contamination_matches_brute_force(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(30)] + ["É", "é", "ΟΔΟΣ", "ΣΑΣ", "οδος", "İ"]
    items = [(i, " ".join(rng.choice(words) for _ in range(n))) for i, n in enumerate([1, 3, 9, 10, 14, 30])] + [(9, None)]
    items += [(20, "ΟΔΟΣ'ΑΒ ΓΔ"), (21, "ΟΔΟΣ.ΑΒ'ΣΑΣ " * 5)]
    docs = [(0, None), (1, "--"), (2, items[3][1]), (3, items[-2][1]), (4, items[-1][1]), (5, "ΟΔΟΣ ΑΒ ΓΔ")]
    for i in range(6, 90):
        cut = items[rng.randrange(1, 6)][1].split()
        a = rng.randrange(len(cut))
        docs.append((i, rng.choice([", ", "'", ".", " "]).join([*(rng.choice(words) for _ in range(9)), *cut[a:a + rng.randint(1, 14)], "end"])))
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(lower))

    want = {}
    for i, text in docs:
        own, hit, found = split(text), set(), set()
        for item, passage in items:
            other = split(passage)
            n = min(10, len(other))
            runs = {tuple(other[a:a + n]) for a in range(len(other) - n + 1)} if n else set()
            for a in range(len(own) - n + 1):
                if tuple(own[a:a + n]) in runs:
                    hit.update(range(a, a + n))
                    found.add(str(item))
        want[i] = (len(own), len(hit), sorted(found))
    found = contamination(spark.createDataFrame(docs, "doc_id int, text string"),
                          spark.createDataFrame(items, "item_id int, text string")).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["item_ids"]) for r in found} == want


def test_schedule_keeps_its_precision_at_high_slots(spark):
    golden = isqrt(5 << 400) - (1 << 200)  # times 2**201
    for start in (0, 46_000_000_000, 10**12):
        rows = spark.range(start, start + 2000).select("id", golden_point(F.col("id")).alias("point")).collect()
        assert all(abs(r["point"] - r["id"] * golden % (1 << 201) / (1 << 201)) < 1e-8 for r in rows)


def test_mix_meets_its_targets(spark):
    rng = random.Random(1)
    rows = [(i, "w " * rng.choice([0, 5, 50, 900]), rng.choice(["a", "b", "b", "b", None])) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string")
    found = mix_sources(docs).toPandas()
    assert len(found) == len(rows) and (found["taken"] <= 2 * found["size"]).all()
    by_source = found.groupby("source", dropna=False).agg(
        taken=("taken", "sum"), target=("target", "first"), size=("size", "sum"))
    assert (abs(by_source["taken"] / by_source["target"] - 1) < 0.03).all()
    assert abs(by_source["target"].sum() / by_source["size"].sum() - 1.5) < 1e-6
    assert mix_sources(docs.repartition(7)).toPandas().sort_values("doc_id")["taken"].tolist() == \
        found.sort_values("doc_id")["taken"].tolist()
    assert mix_sources(docs.limit(0)).count() == 0


def test_pages_keep_only_the_article(spark):
    page = ('<head><title>t</title></head><body><nav><a href="/">menu</a></nav><div class="cookie-notice">We use</div>'
            "<article><h1>Ti&amp;tle</h1><p><b>First\n  para<br>graph<p>Second<script>var a='</p>'</script></p></article>"
            '<div id="comments"><p>nice</p></div><footer>end</footer>')
    assert main_text(page) == "Ti&tle\n\nFirst para graph\n\nSecond"
    rows = extract_text(spark.createDataFrame([(1, None, page), (2, "u", None), (3, "u", "")],
                                              "page_id int, url string, html string")).collect()
    assert [(r["page_id"], r["n_chars"]) for r in rows] == [(1, 32), (2, 0), (3, 0)]


LINE = "Some plain words of the text, long enough to count. "


def test_pages_keep_text_in_links_and_after_anchors():
    page = ('<article><h2><a href="/t">Title</a></h2><p>One<p><a href="/x">All a link</a><p>Go <a href="/y">\n        there\n'
            '      </a><p><a name="s1">Two<p>Three</article>')
    assert main_text(page) == "Title\n\nOne\n\nAll a link\n\nGo there\n\nTwo\n\nThree"


def test_pages_keep_parts_whose_names_only_hold_a_marked_word():
    page = ('<div class="content has-sidebar"><section id="related-work"><h2 class="title" id="related">Past</h2><p>One</p></section>'
            '<div class="elementor-widget"><p>Two</p></div><div class="ad">Buy</div></div>')
    assert main_text(page) == "Past\n\nOne\n\nTwo"
    assert main_text(f'<div class="widget"><p>{LINE * 30}</p></div><p>End</p>').startswith(LINE)


def test_pages_tell_articles_from_teasers_and_comments():
    teasers = "<article><p>Teaser</p></article>" * 3
    assert main_text(f"<div><p>{LINE}</p><p>{LINE}</p></div>{teasers}") == "\n\n".join([LINE.strip()] * 2)
    assert main_text(f"<article><p>Short</p></article><div><p>{LINE}</p></div>") == f"Short\n\n{LINE.strip()}"
    assert main_text(f"<main><p>Short</p><article><p>Text</p></article></main><div><p>{LINE}</p></div>").startswith("Short\n\nText")
    comments = f'<div id="comments"><article class="comment"><p>{LINE * 9}</p></article></div>'
    assert main_text(f"<div><p>Main</p></div>{comments}") == "Main"
    assert main_text(f'<div><p>Main</p></div><article class="comment"><p>{LINE * 9}</p></article>') == "Main"


def test_pages_keep_text_on_both_sides_of_links():
    links = "<ul>" + '<li><a href="/">link</a></li>' * 9 + "</ul>"
    page = f"<body><div><p>{LINE}</p>{links}<p>After</p></div>{links}<div><div><p>Imprint</p></div></div></body>"
    assert main_text(page) == f"{LINE.strip()}\n\nAfter"


def test_pages_leave_out_notices_forms_adverts_and_comments_of_any_length():
    article = f"<div><p>{LINE * 8}</p></div>"
    for attributes in ('class="cookie-notice"', 'class="commentlist"', 'class="comment-thread"', 'class="advertising"',
                       'id="comments_area"', 'class="x newsletter-box"'):
        for n in (1, 26, 200):
            assert main_text(f"<body><div {attributes}><p>{LINE * n}</p></div>{article}</body>") == (LINE * 8).strip()
    assert main_text(f"<body><form><p>{LINE * 200}</p></form>{article}</body>") == (LINE * 8).strip()
    assert main_text(f'<section id="commentary"><p>{LINE}</p></section>') == LINE.strip()


def test_pages_keep_equal_parts_around_links():
    part, links = f"<div><div><p>{LINE * 5}</p></div></div>", "<ul>" + '<li><a href="/">link</a></li>' * 8 + "</ul>"
    assert main_text(f"<body>{part}{links}{part}</body>").count(LINE * 4) == 2


@pytest.mark.parametrize("tag", ["<div>", "<a ", '<a href="', "<td>", "<article>", '<p class="widget">', "<b><div><i>", "</b>",
                                 '<div class="ad">', "<!-- ", "<li><span>", "< ", "&amp;"])
def test_long_odd_pages_are_read_in_one_pass(tag):
    page = f"<p>{LINE}</p>" + tag * (1_000_000 // len(tag))
    start = time.process_time()
    main_text(page + "</i></div>" * 1000)
    assert time.process_time() - start < 12


def test_pages_need_no_end_tags():
    assert main_text('<div><p>One<p class="promo">Buy<p>Two<p>Three, x < 3 and more') == "One\n\nTwo\n\nThree, x < 3 and more"
    assert main_text('<ul><li>One<li class="ad">Buy<li>Two</ul><table><tr><td class="ad">Buy<td>Three<tr><td>Four</table>') == \
        "One\n\nTwo\n\nThree\n\nFour"


def test_language_is_told_apart(spark):
    parts = {"x": ["bal", "dor", "min"], "y": ["ësh", "tük", "vöö"]}
    rng = random.Random(6)
    rows = [(i, " ".join(rng.choice(parts[lang]) + rng.choice(parts[lang]) for _ in range(8)), lang)
            for i in range(40) for lang in parts]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    langs, products = language.train(language.trigram_counts(docs.where("doc_id < 30")))
    found = language.identify(docs, langs, products).where("doc_id >= 30").collect()
    assert found and all(r["lang_pred"] == r["lang"] and 0 < r["score"] <= 1 for r in found)
    # Texts without letters stay undetermined between others.
    odd = [(1, None), (2, "12 !"), (3, "baldor!"), (4, None), (5, ""), (6, "7"), (7, "tük"), (8, None)]
    odd = spark.createDataFrame(odd, "doc_id int, text string").coalesce(1)
    assert [r["lang_pred"] for r in language.identify(odd, langs, products).collect()] == [
        "und", "und", "x", "und", "und", "und", "y", "und"]


@pytest.mark.parametrize("part, label", [("toxicity", "toxic"), ("quality", "quality")])
def test_scores_agree_with_held_out_labels(spark, sf_mid, part, label):
    run = {"toxicity": toxicity.document_toxicity, "quality": quality.document_quality}[part]
    flag = {"toxicity": "predicted", "quality": "kept"}[part]
    known = run(spark, sf_mid).join(spark.read.parquet(f"{sf_mid}/labels.parquet"), "doc_id")
    known = known.where("held_out") if part == "toxicity" else known
    rows = known.select(flag, label).collect()
    assert sum(int(r[flag]) == r[label] for r in rows) >= 0.9 * len(rows)
