"""Text operators against plain Python versions of the same definitions."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from paddock.llm import language, line_dedup, mixing, personal_data, quality_rules, simhash, substring_dedup

WORD = re.compile("[^\x20\x09-\x0d]+")


def some_texts(n, seed=1, vocabulary=30, longest=120):
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(vocabulary)]
    texts = [" ".join(draw.choices(words, k=draw.randint(0, longest))) for _ in range(n)]
    return texts + [texts[3], texts[5] + " tail", "start " + texts[5]]


def test_repeated_passages_match_a_scan_in_order(documents, odd_texts):
    texts = [*some_texts(60, vocabulary=4), *odd_texts[:6], "x y " * 40, "a b c d e f"]
    got = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in substring_dedup.without_repeated_passages(
        documents(texts), window=6, cells=1 << 17).collect()}
    seen = set()
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        goes = set()
        for at in range(len(words) - 5):
            window = tuple(words[at : at + 6])
            goes |= set(range(at, at + 6)) if window in seen else set()
            seen.add(window)
        kept = " ".join(w for k, w in enumerate(words) if k not in goes)
        assert got[i] == (kept, len(words), len(goes))


def test_repeated_passages_of_an_empty_table(documents):
    assert substring_dedup.without_repeated_passages(documents([]), cells=1 << 17).count() == 0


def plain_fingerprint(text, shingle=3):
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    if not words:
        return "0" * 16
    shingles = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return f"{sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)):016x}"


def test_near_duplicates_match_comparing_all_pairs(documents, odd_texts):
    texts = [*some_texts(40), *odd_texts, "É ONE two", "É one TWO"]
    got = sorted(simhash.near_duplicates(documents(texts)).collect())
    prints = [int(plain_fingerprint(t), 16) for t in texts]
    assert [int(r.fingerprint, 16) for r in got] == prints
    classes = list(range(len(texts)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints):
            if (a ^ b).bit_count() <= 3:
                low, high = sorted((classes[i], classes[j]))
                classes = [low if c == high else c for c in classes]
    assert [r.component_id for r in got] == classes


def test_links_of_a_large_group_are_found_in_blocks(spark):
    draw = random.Random(2)
    flips = [1 << b for b in range(64)]
    prints = {draw.choice(flips) ^ draw.choice(flips) ^ (draw.getrandbits(1) << 63) for _ in range(300)} | {(1 << 40) * 1023}
    signed = [(p - (1 << 64) if p >> 63 else p, i) for i, p in enumerate(sorted(prints))]
    links = simhash.near_links(spark.createDataFrame(signed, "fp BIGINT, id BIGINT"), block=16)
    found = simhash.connected_components(links).collect()
    values = sorted(prints)
    linked = {i for i, a in enumerate(values) if any(a != b and (a ^ b).bit_count() <= 3 for b in values)}
    assert {r.node for r in found if r.component_id != r.node} | {min(linked)} == linked


def test_blocks_of_large_groups_are_never_broadcast(spark, capsys):
    prints = spark.createDataFrame([(i, i) for i in range(50)], "fp BIGINT, id BIGINT")
    capsys.readouterr()
    simhash.near_links(prints, block=8).explain()
    assert "BroadcastExchange" not in capsys.readouterr().out


def test_variants_of_halves_are_never_broadcast(spark, capsys):
    prints = spark.createDataFrame([(i * 7919, i) for i in range(50)], "fp BIGINT, id BIGINT")
    capsys.readouterr()
    simhash.near_links(prints).explain()
    assert "SortMergeJoin [variant" in capsys.readouterr().out


def test_one_row_of_each_group_stays_with_its_columns(documents):
    rows = documents(["a b c", "a b c", "q r s t u", "q r s t u"], ids=[4, 2, 9, 9])
    kept = simhash.without_near_duplicates(rows)
    assert kept.columns == rows.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 9]


def test_rows_without_an_id_stay_and_are_mixed(documents):
    rows = documents(["a b c", "a b c", "q r s t u", "x y z"], ids=[4, 2, None, None])
    kept = simhash.without_near_duplicates(rows)
    assert sorted(r.text for r in kept.collect()) == ["a b c", "q r s t u", "x y z"]
    mixed = mixing.mixed(kept).collect()  # one source, so every text is due once
    assert sorted(r.text for r in mixed) == ["a b c", "q r s t u", "x y z"]


def test_quality_measures_and_rules(documents, odd_texts):
    texts = [*some_texts(30, vocabulary=12), *odd_texts, "a|b #c\nx y\nx y\n \n", "GOOD DAY " + " ".join(f"W{i}X" for i in range(80))]
    got = {r.doc_id: r for r in quality_rules.assessed(documents(texts)).collect()}
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        repeated = {k + d for k, w in enumerate(windows) if often[w] > 1 for d in range(3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        assert tuple(got[i])[1:6] == expected
        assert got[i].base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (got[i].base_failed and got[i].kept)
    assert not got[len(texts) - 1].kept  # all in capitals


def test_the_order_of_rules_never_changes_which_documents_pass(documents, odd_texts):
    rows = documents([*some_texts(30), *odd_texts])
    for rules in (quality_rules.RULES, quality_rules.RULES[::-1]):
        failed = {r.doc_id: r.failed for r in rows.select("doc_id", quality_rules.failed_rule(F.col("text"), rules).alias("failed")).collect()}
        assert sorted(r.doc_id for r in quality_rules.passing(rows).collect()) == sorted(i for i, f in failed.items() if f is None)
    assert quality_rules.passing(documents([])).count() == 0


def test_boilerplate_lines_go_per_site(documents):
    pages = [(f"menu\n\npage {i}\nmenu", "a") for i in range(20)] + [("menu\nother", "b"), (None, "b"), ("menu\nx", None), ("", None)]
    rows = documents(pages)
    got = {r.doc_id: r.text for r in line_dedup.without_boilerplate(rows, ratio=0.5).collect()}
    assert got[3] == "\npage 3"
    assert [got[i] for i in range(20, 24)] == ["menu\nother", None, "menu\nx", ""]
    assert line_dedup.without_boilerplate(documents([])).columns == rows.columns


def test_groups_of_copies_keep_their_lines(documents):
    menu = [f"menu\npage {i}" for i in range(60)]
    copies = ["a story\ntold twice"] * 90
    near_copies = [f"a report\nwith figures\nedition {i}" for i in range(12)]
    rows = documents([*menu, *copies, *near_copies, *(f"other {i}" for i in range(100))])
    got = [r.text for r in line_dedup.without_boilerplate(rows).orderBy("doc_id").collect()]
    assert got[:60] == [f"page {i}" for i in range(60)]
    assert got[60:162] == copies + near_copies


def test_boilerplate_matches_counting_pages(documents, odd_texts):
    draw = random.Random(12)
    pages = [("\n".join(f"line {int(draw.paretovariate(0.7))}" for _ in range(draw.randint(0, 9))), f"site {i % 7 * i % 5}") for i in range(300)]
    pages += [(text, site) for text in odd_texts for site in (None, "few pages")] + [("menu\nown", "few pages"), ("menu\nother", "few pages")]
    sites = {}
    for text, site in set(pages):
        sites.setdefault(site, []).append(set((text or "").split("\n")))
    want = []
    for text, site in pages:
        shared = {line: sum(line in page for page in sites[site]) for line in (text or "").split("\n") if WORD.search(line)}
        kept = [line for line in (text or "").split("\n") if shared.get(line, 0) < 3 or shared[line] <= 0.1 * len(sites[site])]
        want.append(None if text is None else "\n".join(kept))
    got = [r.text for r in line_dedup.without_boilerplate(documents(pages)).orderBy("doc_id").collect()]
    assert got == want
    assert sum(a != b[0] for a, b in zip(got, pages, strict=True)) > 50


def test_personal_data_with_checksums_and_context(documents):
    # All numbers and addresses are made up for the test.
    texts = {
        "a@b.c_d@e.f and x@y": ["email:0:5", "email:5:11"],
        "é 1.2.3.4.5.6.7.8 999.1.1.1": ["ip:2:9", "ip:10:17"],
        "4111 1111 1111 1111, 4111 1111 1111 1112": ["card:0:19"],
        "+1 (243) 555-5526 or +1 2": ["phone:0:17"],
        "pay to GB82 WEST 1234 5698 7654 32 or GB83 WEST 1234 5698 7654 32": ["iban:7:34"],
        "GB82 WEST 1234 5698 7654 32 Thank you": ["iban:0:27"],
        "DE89370400440532013000 Bitte, DE89370400440532013000 2024": ["iban:0:22", "iban:30:52"],
        "DE89 3704 0044 0532 0130 00 BIC COBADEFF": ["iban:0:27"],
        "my card is 378282246310005": ["short_card:11:26"],
        "378282246310005 (Amex card)": ["short_card:0:15"],
        "number 378282246310005": [],
        "." * 50_000 + "a" * 50_000: [],
    }
    found = personal_data.with_personal_data(documents([*texts, None]))
    got = [r[0] for r in found.orderBy("doc_id").select(personal_data.span_list(F.col("personal_data"))).collect()]
    assert got == [",".join(spans) for spans in texts.values()] + [""]


def test_places_of_very_many_matches(documents):
    # addresses and numbers made up for the test
    text = " ".join(f"é{i},user{i}@example.org" for i in range(3000))
    found = personal_data.with_personal_data(documents([text, ""])).orderBy("doc_id").collect()
    places = [(m.start(), m.end()) for m in re.finditer(r"user[0-9]+@example\.org", text)]
    assert [(s.start, s.end) for s in found[0].personal_data if s.kind == "email"] == places
    assert found[1].personal_data == []
    assert personal_data.with_personal_data(documents([])).count() == 0


def test_context_counts_up_to_forty_characters_away(documents):
    # a card number that passes its checksum, made up for the test
    number = "378282246310005"
    texts = [f"{'é ' * pad}amex {'. ' * gap}{number}" for pad in (0, 490, 505, 512) for gap in (17, 25)]
    found = personal_data.with_personal_data(documents(texts)).orderBy("doc_id").collect()
    assert [len(row.personal_data) for row in found] == [1, 0] * 4


def test_documents_due_whole_copies_are_all_taken_alike(documents):
    rows = documents([("w " * 5, "a")] * 50 + [("w " * 40, "b")] * 400)
    copies = {r.doc_id: r.copies for r in mixing.mixture(rows).collect()}
    assert {copies[i] for i in range(50)} == {3}  # the small source stops at its cap


def test_a_mixture_meets_its_targets_and_caps(documents):
    texts = [("w " * (i % 40 + 1), source) for source in ("a", "b", "c", None) for i in range(400)] + [(None, "a"), ("", "z")]
    rows = documents(texts)
    got = mixing.mixture(rows, preference=mixing.whole_pages_first(fragment=10)).toPandas()
    assert len(got) == len(texts) and got["copies"].max() <= 3
    taken, total = got["copies"] * got["size"], got["size"].sum()
    for place, share in enumerate((0.5, 0.2, 0.1, 0.2)):  # weights 5, 2, 1 and 2; the source "z" has no words
        own = got["doc_id"] // 400 == place
        assert got[own]["target"].iloc[0] == pytest.approx(share * total)
        assert abs(taken[own].sum() - share * total) <= 40
    again = mixing.mixture(rows, preference=mixing.whole_pages_first(fragment=10)).toPandas()
    assert sorted(zip(got["doc_id"], got["copies"])) == sorted(zip(again["doc_id"], again["copies"]))
    assert mixing.mixed(rows).columns == rows.columns
    assert mixing.mixture(documents([])).count() == 0


def test_shares_divide_again_what_a_cap_cuts_off():
    import numpy as np

    assert mixing.shares(90, np.array([5.0, 2, 1]), np.array([30.0, 90, 90])).tolist() == [30, 40, 20]


def test_languages_of_held_out_documents(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    found = language.identified(rows.where(held_out), language.train(rows.where(~held_out)))
    right = found.join(rows.select("doc_id", "lang"), "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.98


def test_a_rare_language_is_learnt_beside_a_frequent_one(documents):
    rows = documents(["the house and the tree"] * 3000 + ["das haus und der baum"] * 6)
    labelled = rows.withColumn("lang", F.when(F.col("text").startswith("das"), "de").otherwise("en"))
    model = language.train(labelled, per_language=20)
    got = [r.lang_pred for r in language.identified(documents(["der baum", "the tree"]), model).orderBy("doc_id").collect()]
    assert got == ["de", "en"]


def test_texts_without_letters_have_no_language(documents):
    model = language.LanguageModel([("en", "the", 3), ("de", "der", 3)])
    got = [(r.lang_pred, r.score) for r in language.identified(documents([None, "12 ½ _", "the", "ther"]), model).collect()]
    assert got[:2] == [("und", 0.0)] * 2 and got[2][0] == got[3][0] == "en"
    untaught = language.train(documents([]))
    assert language.identified(documents(["the"]), untaught).first().lang_pred == "und"
