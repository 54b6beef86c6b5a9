"""Each operator against a plain version of itself, on small made-up texts with odd rows."""

import collections
import os
import random
import re
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lookback.llm import licenses
from lookback.llm.decontaminate import contamination_report, remove_copied_passages
from lookback.llm.language import fit_language_model, identify_language, keep_identified
from lookback.llm.line_dedup import align, delete_repeated_lines
from lookback.llm.main_text import main_text, minimum_cut
from lookback.llm.mixing import capped_targets, mix_documents, plan_mix, sainte_lague, shard_counts, with_sizes
from lookback.llm.near_duplicates import keep_one_of_each_group, near_duplicate_groups
from lookback.llm.range_coder import decode_ids, encode_ids
from lookback.llm.surrogates import replace_personal_data, stand_ins
from lookback.llm.token_files import read_token_files, write_token_files
from lookback.llm.top_scores import top_scores

DOCS = "doc_id long, text string, lang string, source string, n_hit long"
SMALL = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def _rows(texts):
    return [(i, text, "en", f"s{i % 3}" if i % 7 else None, i) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    vocabulary = [f"w{i}" for i in range(60)] + ["Élan", "ÜBER", "naïve"]
    out = [" ".join(draw.choices(vocabulary, k=draw.choice([1, 3, 5, 30, 80]))) for _ in range(40)]
    for k in range(40):
        words = out[draw.randrange(40)].split()
        words[draw.randrange(len(words))] = "changed"
        out.append(" ".join(words))
    return [*out, out[0], out[3].upper(), None, "", " \n\t ", "x" * 3000, "long " * 5000]


def test_copied_words_equal_a_plain_search(spark, texts):
    items = [(1, texts[5]), (2, " ".join(texts[7].split()[:14])), (3, "w1 w2"), (3, "w1 w2"), (4, None), (5, "!?"), (None, "changed")]
    word = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
    windows = collections.defaultdict(set)
    for item, text in items:
        words = word.findall((text or "").translate(SMALL))
        size = min(10, len(words))
        for a in range(len(words) - size + 1 if words else 0):
            windows[tuple(words[a : a + size])].add(item)
    expected = []
    for i, text in enumerate(texts):
        words, hit, found = word.findall((text or "").translate(SMALL)), set(), set()
        for size in {len(w) for w in windows}:
            for a in range(len(words) - size + 1):
                if tuple(words[a : a + size]) in windows:
                    hit.update(range(a, a + size))
                    found |= windows[tuple(words[a : a + size])]
        expected.append((i, len(words), len(hit), len(found - {None}), bool(hit)))
    docs, table = spark.createDataFrame(_rows(texts), DOCS), spark.createDataFrame(items, "item_id long, text string")
    report = contamination_report(docs, table)
    assert sorted(tuple(r)[:4] + (r.contaminated,) for r in report.collect()) == expected
    assert contamination_report(docs, table.limit(0)).where("contaminated").count() == 0
    cleaned = remove_copied_passages(docs, table, max_share=1.0)
    assert cleaned.columns == docs.columns and cleaned.count() == len(texts)
    assert {r.doc_id: r.text for r in cleaned.collect()}[80] == ({r.doc_id: r.text for r in cleaned.collect()}[0])


def test_groups_equal_a_comparison_of_all_pairs(spark, texts):
    sets = []
    for text in texts:
        words = re.findall("[^\x20\x09-\x0d]+", (text or "").translate(SMALL))
        sets.append({tuple(words[a : a + 5]) for a in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    smallest = {g: group.index(g) for g in group}
    docs = spark.createDataFrame(_rows(texts), DOCS)
    got = sorted(map(tuple, near_duplicate_groups(docs).collect()))
    assert got == [(i, len(s), smallest[group[i]]) for i, s in enumerate(sets)]
    kept = keep_one_of_each_group(docs.union(docs.where("doc_id = 3")))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(smallest.values()))
    assert near_duplicate_groups(docs.limit(0)).count() == 0


@pytest.mark.parametrize("n", [0, 1, 2047, 2048, 2049, 9000])
def test_ids_survive_the_range_coder(n):
    draw = np.random.default_rng(n)
    for ids in (draw.integers(0, 2**32, n), draw.zipf(1.4, n) % 50000, np.zeros(n)):
        assert np.array_equal(decode_ids(encode_ids(ids.astype(np.uint32))), ids.astype(np.uint32))


def test_damage_is_noticed():
    data = bytearray(encode_ids(np.arange(5000, dtype=np.uint32)))
    data[-2000] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        decode_ids(bytes(data))


def test_token_files_hold_what_the_tokenizer_gives(spark, texts, tmp_path):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        content = file.read()
    tokenizer = Tokenizer.from_str(content)
    odd = [*texts, "a\tb c <|endoftext|> don't  ΣΑΣ é İ"]
    docs = spark.createDataFrame(_rows(odd), DOCS)
    write_token_files(docs, str(tmp_path / "ids"), content, end_id=1, by_word=True)
    start = 0
    for row, text in zip(read_token_files(spark, str(tmp_path / "ids")).orderBy("doc_id").collect(), odd, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_minimum_cut_is_the_cheapest_labelling():
    draw = random.Random(1)
    for _ in range(150):
        n = draw.randint(1, 7)
        costs = [draw.randint(-9, 9) for _ in range(n)]
        edges = {(i, j): draw.randint(0, 6) for i in range(n) for j in range(i) if draw.random() < 0.6}

        def price(side):
            return sum(abs(c) for c, s in zip(costs, side) if (c > 0) != s and c) + sum(v for (i, j), v in edges.items() if side[i] != side[j])

        assert price(minimum_cut(costs, edges)) == min(price([bool(k >> i & 1) for i in range(n)]) for k in range(1 << n))


def test_main_text_leaves_boilerplate_out():
    # A made-up page.
    page = """<html><head><title>T</title><script>var a = "</p>";</script></head><body><header><p>My site</p></header>
    <nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice">We use cookies.</div>
    <article><h1>A &amp; B</h1><p>First   <b>bold</b>&nbsp;text.<p>So.</p><aside>Read more</aside><form><p>Your mail</p></form></article>
    <div id="comments"><p>I do not agree with a word of this long and thoughtful article, sorry.</p></div><footer>&copy; me</footer>"""
    assert main_text(page) == "A & B\nFirst bold text.\nSo."
    assert main_text(None) == main_text("") == main_text("<<p") .replace("<", "") == ""


def test_names_of_wrappers_do_not_hide_the_article():
    # Made-up pages.
    told = "This is the story of a wrapper that was named after what stood beside it, and of the many words that it held all along."
    comments = f'<div id="comments"><article class="comment"><p>{told[:60]}</p></article></div><div class="sidebar"><p>Other news of the day</p></div>'
    for page in (
        f'<body class="single-post right-sidebar"><p>{told}</p>{comments.replace("article", "div")}',
        f'<body><div class="has-sidebar widget"><article class="post no-comments"><p>{told}</p></article></div>{comments}',
        f'<body><div class="elementor-widget"><div><p>{told}</p></div></div><nav>Home</nav>',
        f'<body><div class="page with sidebar"><p>{told}</p></div><footer>Me</footer>',
        f'<body><form id="all"><main><p>{told}</p></main></form>{comments}',
    ):
        assert main_text(page) == told, page


def test_links_and_short_pages_stay_and_responses_go():
    # Made-up pages.
    told = "This is the story of a list that held nothing but one link, and of the article around it."
    page = f"""<article><p>{told}</p><ul><li><a href="/x">The link</a></li></ul>
    <section class='responses'><p>{told} I was there and saw it all with my own eyes, said a reader.</p></section></article>"""
    assert main_text(page) == f"{told}\nThe link"
    assert main_text("<nav><a href='/'>Home</a></nav><p>Gone fishing.</p><footer>Me</footer>") == "Gone fishing."
    assert main_text("<nav><a href='/'>Home</a></nav><p><a href='/a'>More</a></p><footer>Me</footer>") == ""


def test_languages_are_told_apart(spark):
    draw = random.Random(2)
    words = {"en": "the and of with that this", "de": "der und mit nicht das ist", "fr": "le des avec que dans est", "es": "el los con que por está"}
    rows = [(i, " ".join(draw.choices(words[lang].split(), k=12)), lang) for i, lang in enumerate(list(words) * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_language_model(docs.where("doc_id % 4 <> 2 or doc_id > 80"))
    odd = spark.createDataFrame([(900, None, "en"), (901, "12 !", "en"), (902, "", None)], docs.schema)
    found = identify_language(docs.union(odd), model)
    assert found.where("doc_id < 900 and lang_pred <> lang").count() <= 2
    assert {r.lang_pred for r in found.where("doc_id >= 900").collect()} == {"und"}
    assert keep_identified(docs.union(odd), model).count() == len(rows)
    assert {r.lang_pred for r in identify_language(docs, fit_language_model(docs.limit(0))).collect()} == {"und"}


def test_seats_go_to_the_highest_quotients():
    draw = random.Random(3)
    for _ in range(50):
        votes, seats = [draw.randint(0, 50) for _ in range(5)], draw.randint(0, 40)
        won = [0] * 5
        for _ in range(seats if sum(votes) else 0):
            won[max(range(5), key=lambda i: (votes[i] / (2 * won[i] + 1), -i))] += 1
        got = sainte_lague(np.array(votes), seats)
        assert sorted(v / (2 * w + 1) for v, w in zip(votes, got)) == sorted(v / (2 * w + 1) for v, w in zip(votes, won))
    assert capped_targets([10, 100, 100], [5, 2, 1]).tolist() == [30, 120, 60]


def test_the_mix_meets_its_targets(spark, texts):
    docs = spark.createDataFrame(_rows(texts * 5), DOCS)
    rows = plan_mix(with_sizes(docs), (5.0, 2.0, 1.0)).collect()
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 64
    assert all(r.taken <= 3 * r.size for r in rows)
    mixed = mix_documents(docs, (5.0, 2.0, 1.0))
    assert mixed.columns == docs.columns
    assert sum(len(r.text.split()) for r in mixed.collect()) == sum(r.taken for r in rows)
    assert mix_documents(docs.limit(0), (1.0,)).count() == 0
    # Columns named like those of the plan pass through, and three words are a corpus, too.
    clashing = spark.createDataFrame([(1, "a b c", "s", 7, "x", 8)], "doc_id long, text string, source string, size long, shard string, words int")
    assert [tuple(r) for r in mix_documents(clashing, (1.0,)).collect()] == [(1, "a b c", "s", 7, "x", 8)]


def test_a_large_source_has_many_shards():
    assert shard_counts(pd.Series([0, 1, 1_000_000, 4_800_000])).tolist() == [1, 1, 1, 5]


def test_top_scores_equal_a_full_comparison(spark):
    draw = np.random.default_rng(4)
    vectors = {i: draw.integers(-3, 4, 6).tolist() for i in range(120)}
    table = spark.createDataFrame([*vectors.items(), (7, vectors[7]), (None, [1] * 6), (500, None)], "vec_id long, vector array<long>")
    expected = []
    for q in range(0, 120, 20):
        best = sorted((-int(np.dot(v, vectors[q])), i) for i, v in vectors.items() if i != q)[:9]
        expected += [(q, rank + 1, i, -score) for rank, (score, i) in enumerate(best)]
    assert sorted(map(tuple, top_scores(table, table.where("vec_id % 20 = 0 and vec_id < 120"), 9).collect())) == expected
    assert top_scores(table.where("vec_id < 5"), table.where("vec_id = 0"), 9).count() == 4


def test_large_components_are_multiplied_exactly(spark):
    draw = random.Random(8)
    vectors = {i: [draw.randint(-9, 9) for _ in range(4)] for i in range(40)}
    vectors[40] = [(1 << 59) + 1, -(1 << 59), 3, (1 << 58) + 7]  # its own square fits no long, but is never asked for
    vectors[41] = [(1 << 58) + 3, 5]
    table = spark.createDataFrame([*vectors.items()], "vec_id long, vector array<long>")
    vectors[41] += [0, 0]
    queries = [q for q in range(40) if all(abs(sum(a * b for a, b in zip(v, vectors[q]))) < 1 << 63 for v in vectors.values())]
    expected = []
    for q in queries:
        best = sorted((-sum(a * b for a, b in zip(v, vectors[q])), i) for i, v in vectors.items() if i != q)[:5]
        expected += [(q, rank + 1, i, -score) for rank, (score, i) in enumerate(best)]
    assert len(queries) > 10
    assert sorted(map(tuple, top_scores(table, table.where(F.col("vec_id").isin(queries)), 5).collect())) == expected
    with pytest.raises(Exception, match="exceeds the range"):
        top_scores(table, table.where("vec_id >= 40"), 5).collect()


def test_alignment_keeps_order_and_content():
    draw = random.Random(6)
    for _ in range(300):
        a, b = ([draw.randint(0, 9) for _ in range(draw.randint(0, 12))] for _ in range(2))
        end = (0, 0)
        for i, j, n in align(a, b):
            assert i >= end[0] and j >= end[1] and a[i : i + n] == b[j : j + n]
            end = i + n, j + n
    assert align([1, 2, 2, 3], [9, 1, 2, 2, 3]) == [(0, 1, 4)]


def test_shared_passages_go_from_the_later_document(spark):
    passage = "a passage of more than ten words that two documents have in common\nand its end"
    rows = [(2, f"new\n{passage}\nlast"), (1, f"{passage}\nfirst"), (3, None), (4, ""), (5, "first"), (None, "alone")]
    got = {r.doc_id: (r.text, r.n_deleted) for r in delete_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (f"{passage}\nfirst", 0), 2: ("new\nlast", 2), 3: (None, 0), 4: ("", 0), 5: ("first", 0), None: ("alone", 0)}


def test_words_are_what_white_space_separates(spark):
    eleven = "\t".join("one two three four five six seven eight nine ten eleven".split())
    rows = [(1, f"x{' ' * 10}y\n{eleven}\r\nend\r"), (2, f"new\nx{' ' * 10}y\n\t{eleven}\nlast")]
    got = {r.doc_id: r.text for r in delete_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1] == rows[0][1] and got[2] == "new\nlast"
    spaced = [(1, f"x{' ' * 10}y\nmore"), (2, f"new\nx{' ' * 10}y")]
    assert {r.text for r in delete_repeated_lines(spark.createDataFrame(spaced, "doc_id long, text string")).collect()} == {t for _, t in spaced}


def test_short_addresses_never_run_out_of_stand_ins(spark):
    letters = "abcdefghijklmnopqrstuvwxyz"
    addresses = [f"{a}@{b}.co" for a in letters for b in letters][:450]  # 676 exist
    found = stand_ins(spark.createDataFrame([(a,) for a in addresses], "value string"), "made-up key").collect()
    new = {r.stand_in for r in found}
    assert len(found) == len(new) == 450 and not new & set(addresses)
    assert all(re.fullmatch(r"[a-z]+@[a-z]\.co", x) for x in new)


def test_every_passage_of_an_earlier_document_goes(spark):
    draw = random.Random(7)
    lines = ["", "", "one", "two words", "three short words", "just five words in here", "a line that has as many as ten words itself"]
    docs = [[draw.choice(lines) for _ in range(draw.randint(1, 9))] for _ in range(60)]
    ten, more = "a line of ten words that two documents both have", "another line of ten words that they have as well"
    docs += [[ten, more], [more, ten], [ten, "new", ten], ["so it begins with six words", "and then five more words"], ["x", "so it begins with six words", "and then five more words"]]
    expected = {}
    for k, later in enumerate(docs):
        gone = set()
        for a in range(len(later)):
            for b in range(a + 1, len(later) + 1):
                enough = sum(len(x.split()) for x in later[a:b]) >= 10
                if enough and any(later[a:b] == d[i : i + b - a] for d in docs[:k] for i in range(len(d))):
                    gone.update(range(a, b))
        expected[k] = "\n".join(x for i, x in enumerate(later) if i not in gone), len(gone)
    table = spark.createDataFrame([(k, "\n".join(d)) for k, d in enumerate(docs)], "doc_id long, text string")
    assert {r.doc_id: (r.text, r.n_deleted) for r in delete_repeated_lines(table).collect()} == expected


def test_stand_ins_keep_kind_and_identity(spark):
    # All personal data here is made up.
    text = "Write to jo.doe@mail.example.com or +1 (017) 555-7713, host 10.20.30.40. Mrs. Ada Bell met Mr. Bell."
    rows = [(1, text), (2, "Again jo.doe@mail.example.com."), (3, "Nothing here."), (4, None), (5, "другой Господин Иванов"), (1, text)]
    out = replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "k").orderBy("doc_id").collect()
    by_id = {r.doc_id: r.text for r in out}
    assert len(out) == 6 and by_id[3] == "Nothing here." and by_id[4] is None
    for secret in ("jo.doe", "555-7713", "10.20.30.40", "Bell", "Ada"):
        assert secret not in by_id[1]
    mail = re.search(r"[a-z]{2}\.[a-z]{3}@[a-z]{4}\.[a-z]{7}\.com", by_id[1])[0]
    assert mail in by_id[2] and re.search(r"\+1 \(\d{3}\) \d{3}-\d{4}", by_id[1])
    ada, surname, same = re.search(r"Mrs\. (\w+) (\w+) met Mr\. (\w+)", by_id[1]).groups()
    assert ada.endswith("a") and surname == same and re.search("Господин [А-Я][а-я]+", by_id[5])


def test_names_recur_and_digits_are_grouped_in_any_way(spark):
    # All personal data here is made up.
    text = "Mr. John Smith came. Smith's card is 4000 1234 5678 9010, SMITH said; John agreed with Herr Dr. Kranz and Dr. Anna Poll. Poll left."
    rows = [(1, text), (2, "Card 4000123456789010, phone +49 30 1234567."), (3, "Phone +49301234567. Smith is a trade.")]
    out = {r.doc_id: r for r in replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "k").collect()}
    name = r"(\w+)"
    john, smith, again, card, loud, john_again, kranz, anna, poll, poll_again = re.fullmatch(
        rf"Mr\. {name} {name} came\. {name}'s card is (\d{{4}} \d{{4}} \d{{4}} \d{{4}}), {name} said; {name} agreed with Herr Dr\. {name} and Dr\. {name} {name}\. {name} left\.", out[1].text
    ).groups()
    assert smith == again == loud.capitalize() and john == john_again and poll == poll_again
    assert not {"John", "Smith", "SMITH", "Kranz", "Anna", "Poll"} & {john, smith, loud, kranz, anna, poll}
    assert out[1].n_replaced == 8 and card != "4000 1234 5678 9010"
    assert f"Card {card.replace(' ', '')}," in out[2].text
    phone = re.search(r"\+49 \d\d \d{7}", out[2].text)[0]
    assert out[3].text == f"Phone {phone.replace(' ', '')}. Smith is a trade."


def test_licenses_are_found_by_their_notices(spark):
    for notices in licenses.TEMPLATES.values():
        for notice in notices:
            assert licenses.anchored_share(notice) > 1 - licenses.CONTAINMENT
    filler = " ".join(f"word{i}" for i in range(40))
    rows = [(i, f"{filler} {notices[-1]}. {filler}") for i, notices in enumerate(licenses.TEMPLATES.values())]
    rows += [(90, None), (91, ""), (92, f"{filler} the license of software"), (93, "license")]
    got = {(r.doc_id, r.license) for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {(i, name) for i, name in enumerate(licenses.TEMPLATES)} <= got and max(i for i, _ in got) < 90


def test_real_headers_and_spdx_lines_are_found(spark):
    texts = {
        "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that",
        "LGPL": "modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either",
        "AGPL-3.0": "it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3",
        "MPL-2.0": "# SPDX-License-Identifier: MPL-2.0\nimport os",
        "Apache-2.0 ISC MIT": "// SPDX-License-Identifier: Apache-2.0 OR (MIT AND ISC)\nthis OR that",
    }
    table = spark.createDataFrame(list(texts.items()), "doc_id string, text string")
    got = {(r.doc_id, r.license) for r in licenses.scan_licenses(table).collect()}
    assert got == {(names, name) for names in texts for name in names.split()}
    own = spark.createDataFrame([(1, "you may do as you like with it all"), (2, "you may not")], "doc_id long, text string")
    assert [r.doc_id for r in licenses.scan_licenses(own, {"own": ["do as you like with it"]}).collect()] == [1]
