"""Corpus operators against brute force, round trips and held-out accuracy. All texts are made up for the tests."""

import os
import random
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from meterflow.llm import (
    byte_pairs, contamination, languages, licenses, near_duplicates, quality, repeated_lines, shards, suffixes, urls,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, words string, key long, root long"


def prose(seed: int, n: int, letters: str = "abcdefgh") -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice(letters) for _ in range(rng.randint(2, 9))) for _ in range(n)]


def words_of(text):
    return re.findall("[^\x20\x09-\x0d]+", (text or "").lower())


PASSAGE = " ".join(prose(1, 70))
BASE = prose(2, 300)
ITEM = prose(3, 20)
TEXTS = {
    1: " ".join(BASE), 2: " ".join(BASE), 3: " ".join([*BASE[:150], "changed", *BASE[151:]]),
    4: " ".join(prose(4, 80)) + "\n" + PASSAGE + "\n" + " ".join(prose(5, 90)),
    5: " ".join(prose(6, 60)) + "\n" + PASSAGE + "\n" + " ".join(prose(7, 100)),
    6: " ".join([*prose(8, 50), *ITEM[:9], "replaced", *ITEM[10:], *prose(9, 50)]),
    7: None, 8: "", 9: " \n\t ", 10: "Word", 11: "12 34 !!", 12: " ".join(prose(10, 30000)),
    13: "Heading of a page\n" + " ".join(prose(11, 120)), 14: "Heading of a page\n" + " ".join(prose(12, 120)),
}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "aa", None, 0, "x", 1, 2) for i, t in TEXTS.items()]
    return spark.createDataFrame([*rows, rows[3], (None, TEXTS[1], None, None, None, None, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame([(5, " ".join(ITEM).upper() + "!"), (6, None), (None, TEXTS[4]), (7, "too short")],
                                 "item_id long, text string")


def test_near_duplicates(docs, none):
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(docs).collect()}
    for i, text in TEXTS.items():
        w = words_of(text)
        assert got[i].n_shingles == len({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else ())
        assert got[i].component_id == (1 if i in (1, 2, 3) else i) and got[i].kept == (i not in (2, 3))
    assert got[None].component_id is None and got[None].kept
    assert near_duplicates.near_duplicates(none).count() == 0
    assert near_duplicates.drop_near_duplicates(docs).columns == docs.columns


def test_chains_of_near_copies_match_brute_force(spark):
    rng, texts, word = random.Random(5), {}, prose(20, 120)
    for i in range(60):
        word = list(word)
        for _ in range(rng.choice([1, 1, 2, 6])):
            word[rng.randrange(len(word))] = f"w{i}x{rng.random()}"
        texts[i] = " ".join(word)
    sets = {i: {tuple(t.split()[k:k + 5]) for k in range(116)} for i, t in texts.items()}
    root = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(frame).collect()} == root


def test_linked_members_of_a_table_do_not_meet_each_other(spark):
    roots = [1] * 200 + [500, 600, 600]
    entries = spark.createDataFrame([(9, (i,), root, [0], (200, 1)) for i, root in enumerate(roots)], (
        "key long, one struct<doc:long>, root long, folded array<long>, largest struct<size:long,root:long>"))
    ones, others = near_duplicates._meetings(entries)
    met = ones.join(others, "key")
    between = {(a, b) for a in range(203) for b in range(a) if roots[a] != roots[b]}
    assert met.count() <= 2 * len(between)
    pairs = met.filter("root != other_root").select("one.doc", F.col("other.doc").alias("other_doc")).collect()
    assert {(max(p), min(p)) for p in pairs} == between


def test_folded_sets_never_differ_more_than_the_sets():
    rng = np.random.default_rng(1)
    for size in (1, 50, 3000):
        one = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64))
        other = np.unique(np.concatenate([one[: size // 2], rng.integers(0, 1 << 63, size // 3, dtype=np.uint64)]))
        cells = np.bitwise_count((near_duplicates._folded(one) ^ near_duplicates._folded(other)).view(np.uint64)).sum()
        assert cells <= len(np.setxor1d(one, other))
        assert not (near_duplicates._folded(one) ^ near_duplicates._folded(one[::-1])).any()


def test_repeated_passages(docs, none):
    found = suffixes.repeated_passages(docs).collect()
    for r in found:
        later, earlier = words_of(TEXTS[r.doc_id]), words_of(TEXTS[r.copy_of])
        assert r.n_words >= 50
        assert later[r.first_word:r.first_word + r.n_words] == earlier[r.copy_word:r.copy_word + r.n_words]
    assert {r.doc_id for r in found} == {2, 3, 5}
    assert [(r.first_word, r.n_words) for r in found if r.doc_id == 5] == [(60, 70)]
    left = {r.doc_id: r.text for r in suffixes.drop_repeated_passages(docs).collect()}
    assert left[2] == "" and PASSAGE not in left[5] and words_of(left[5]) == [*prose(6, 60), *prose(7, 100)]
    assert left[4] == TEXTS[4] and left[7] is None and len(left) == len(TEXTS) + 1
    assert suffixes.drop_repeated_passages(none).count() == 0


def test_edited_copies_lose_every_repeated_passage(spark):
    rng, base, texts = random.Random(7), prose(30, 120), {}
    for i in range(300):
        texts[i] = [f"x{rng.random()}" if rng.random() < 1 / 40 else w for w in base]
    texts[300] = prose(31, 60) * 3
    seen, want = set(), {}
    for i, text in texts.items():
        for k in range(len(text) - 49):
            window = tuple(text[k:k + 50])
            if window in seen:
                want.setdefault(i, set()).update(range(k, k + 50))
            seen.add(window)
    frame = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    got = {}
    for r in suffixes.repeated_passages(frame.repartition(5)).collect():
        assert texts[r.doc_id][r.first_word:r.first_word + r.n_words] == texts[r.copy_of][r.copy_word:r.copy_word + r.n_words]
        got.setdefault(r.doc_id, set()).update(range(r.first_word, r.first_word + r.n_words))
    assert got == want


def test_repeated_lines(docs, none):
    got = {r.doc_id: r for r in repeated_lines.without_repeated_lines(docs).collect()}
    assert set(got) == {2, 5, 14} and {i for i, r in got.items() if r.removed} == {2, 5}
    assert [TEXTS[14][r.begin:r.end] for r in got[14].repeated] == ["Heading of a page\n"] and got[14].text == TEXTS[14]
    (span,) = got[5].removed
    assert TEXTS[5][span.begin:span.end] == PASSAGE + "\n"
    assert got[5].text == TEXTS[5].replace(PASSAGE + "\n", "") and got[2].text == ""
    assert repeated_lines.without_repeated_lines(none).count() == 0


def test_single_repeated_lines_go_and_headings_stay(spark):
    line, other = "Sign up for our weekly letter.", "All rights reserved by the made-up firm."
    texts = {1: f"{line}\nOne is new.\n{other}\n", 2: f"Two is new.\nSIGN up for our  weekly letter.\nSo is this.\n{other}\n\n{line}",
             3: "One is new.\nThree follows here, which is new."}
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got, rest = repeated_lines.without_repeated_lines(frame, min_words=5).orderBy("doc_id").collect()
    assert got.doc_id == 2 and got.text == "Two is new.\nSo is this.\n" and rest.text == texts[3] and not rest.removed
    assert [texts[2][r.begin:r.end] for r in got.removed] == ["SIGN up for our  weekly letter.\n", f"{other}\n\n", line]


def without_repeated_sentences(texts, min_words):
    """Each text without runs of sentences that an earlier one holds, found one by one."""
    seen, out = set(), {}
    for i, text in sorted(texts.items()):
        run, kept = [], []
        for part in [*re.findall(r"(?s).*?(?:\n|[.!?]\s|$)", text), None]:
            key = None if part is None else tuple(words_of(part))
            if key == ():
                (run if run else kept).append(part)
            elif key in seen:
                run.append(part)
            else:
                kept += run if sum(len(words_of(p)) for p in run) < min_words else []
                run, kept = [], kept + ([part] if part else [])
            seen.add(key)
        out[i] = "".join(kept)
    return out


def test_passages_within_lines_go(spark):
    rng = random.Random(8)
    sentence = lambda: " ".join(prose(rng.random(), rng.randint(1, 15))) + rng.choice([". ", "! ", ".\n", "\n", "? "])
    shared, texts = [sentence() for _ in range(60)], {}
    for i in range(80):
        at = rng.randrange(50)
        texts[i] = "".join([*(sentence() for _ in range(rng.randint(0, 4))), *shared[at:at + rng.randint(0, 9)], *(sentence() for _ in range(rng.randint(1, 4)))])
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    got = {r.doc_id: r.text for r in repeated_lines.without_repeated_lines(frame).collect()}
    expected = without_repeated_sentences(texts, repeated_lines.MIN_WORDS)
    assert {i: got.get(i, t) for i, t in texts.items()} == expected
    assert 20 < sum(expected[i] != t for i, t in texts.items()) < 80


def test_contamination_tolerates_replaced_words(docs, items, none):
    (row,) = contamination.contaminated(docs, items).filter("item_id = 5").collect()
    assert (row.doc_id, row.first_word, row.n_words, row.n_equal) == (6, 50, 20, 19)
    assert contamination.drop_contaminated(docs, items).filter("doc_id = 6").count() == 0
    assert contamination.contaminated(none, items).count() == 0
    assert contamination.contaminated(docs, items.limit(0)).count() == 0


def test_contamination_finds_items_with_a_quarter_of_their_words_replaced(spark):
    rng, items, texts, equal = random.Random(6), {}, {}, {}
    for i, n in enumerate([9, 12, 13, 15, 16, 17, 20, 24] * 25):
        items[i] = prose(1000 + i, n)
        spots = (0, 1, n - 2, n - 1)[:n // 4] if i < 8 else rng.sample(range(n), n // 4)
        copy = [f"x{k}" if k in spots else w for k, w in enumerate(items[i])]
        equal[i] = n - len(spots)
        texts[i] = [*prose(2000 + i, 30), *copy, *prose(3000 + i, 30)]
    frame = lambda rows, key: spark.createDataFrame([(i, " ".join(t)) for i, t in rows.items()], f"{key} long, text string")
    got = {(r.doc_id, r.item_id): r for r in contamination.contaminated(frame(texts, "doc_id"), frame(items, "item_id")).collect()}
    assert set(got) == {(i, i) for i in items}
    assert all((r.first_word, r.n_words, r.n_equal) == (30, len(items[i]), equal[i]) for (i, _), r in got.items())
    # Twelve words of a longer item are no overlap.
    part = {1: [*prose(4000, 30), *items[7][:12], *prose(4001, 30)]}
    assert contamination.contaminated(frame(part, "doc_id"), frame(items, "item_id")).count() == 0


def test_shards_are_balanced_and_gapless(docs, none):
    rows = shards.balanced_shards(docs, 3).collect()
    assert len(rows) == docs.count()
    by_shard = {}
    for r in rows:
        assert r.doc_id is None or r.size == len((TEXTS[r.doc_id] or "").encode()) + 8
        by_shard.setdefault(r.shard, []).append(r)
    assert all(sorted(r.slot for r in s) == list(range(len(s))) for s in by_shard.values())
    even = sum(r.size for r in rows) / 3
    assert all(abs(sum(r.size for r in s) - even) <= max(r.size for r in rows) for s in by_shard.values())
    assert shards.balanced_shards(none).count() == 0


def test_byte_pairs_equal_a_reference_encoder(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANK_FILE)
    encoder = tiktoken.Encoding("test", pat_str=byte_pairs.PIECES, mergeable_ranks=byte_pairs.read_ranks(path), special_tokens={})
    rng = random.Random(1)
    texts = ["".join(rng.choice("ab sté'lrvemd  \n\t 1½!!'.日🙂") for _ in range(rng.randint(0, 50))) for _ in range(500)]
    texts += ["a" * 999, None, "", "it's they're 'll''s", "<|endoftext|>"]
    frame = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    for r in byte_pairs.encode_documents(frame, path).collect():
        want = encoder.encode_ordinary(texts[r.doc_id] or "")
        assert memoryview(bytes(r.token_ids)).cast("I").tolist() == want and r.n_tokens == len(want)
        assert bytes(r.decoded).decode() == (texts[r.doc_id] or "")


def test_languages_are_told_apart_on_held_out_texts(spark, docs, none):
    alphabets = {"aa": "abcdefgh", "bb": "defghijk", "cc": "mnopqrst"}
    rows = [(i, " ".join(prose(i, 40, a)), lang) for i, (lang, a) in enumerate(list(alphabets.items()) * 40)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = languages.LanguageModel(frame.filter("doc_id < 90"))
    got = languages.identify_languages(frame.filter("doc_id >= 90"), model).collect()
    assert len(got) == 30 and all(r.lang_pred == rows[r.doc_id][2] and 0.5 < r.score <= 1 for r in got)
    mixed = spark.createDataFrame([(1, " ".join(prose(1, 60, "abcdefgh") + prose(2, 30, "mnopqrst")))], "doc_id long, text string")
    (r,) = languages.identify_languages(mixed, model).collect()
    assert set(r.languages) == {"aa", "cc"} and abs(r.score - 2 / 3) < 0.1
    odd = {r.doc_id: r.lang_pred for r in languages.identify_languages(docs, model).collect()}
    assert [odd[i] for i in (7, 8, 9, 11)] == ["und"] * 4 and odd[10] != "und"
    assert languages.identify_languages(none, model).count() == 0
    assert {r.lang_pred for r in languages.identify_languages(docs, languages.LanguageModel(none)).collect()} == {"und"}


def test_license_notices(spark, none):
    frame = spark.createDataFrame([(1, "Some text.\nreleased under  the MIT license"), (2, None), (3, "The MIT is a school"),
                                   (4, "LICENSED UNDER THE APACHE LICENSE, VERSION 2.0")], "doc_id long, text string")
    got = {(r.doc_id, r.line, r.license) for r in licenses.license_notices(frame).collect()}
    assert got == {(1, 1, "MIT"), (4, 0, "Apache-2.0")}
    assert licenses.license_notices(none).count() == 0


def test_license_notices_across_and_within_lines(spark):
    mit = dict(licenses.NOTICES[3:4])["MIT"].split()
    wrapped = "\n".join("# " + " ".join(mit[i:i + 12]) for i in range(0, len(mit), 12))
    gpl = (licenses.TEXTS / "GPL-3.0-only.txt").read_text()
    texts = {1: f"import os\n\n{wrapped}\n\nprint(1)", 2: "Our made-up tool, released under the MIT license, runs on any machine and needs no care.",
             3: f"Preface.\n{gpl}", 4: "Released under the MIT License.\n" * 3, 5: "The license of the software and the terms of the work. " * 40}
    got = {}
    for r in licenses.license_notices(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect():
        got.setdefault(r.doc_id, []).append((r.line, r.license, r.notice))
    assert got[1] == [(2, "MIT", wrapped)] and got[2] == [(0, "MIT", texts[2])]
    assert ("GPL-3.0-only" in {license for _, license, _ in got[3]}) and max(len(n) for _, _, n in got[3]) > 0.9 * len(gpl)
    assert sorted(got[4]) == [(i, "MIT", "Released under the MIT License.") for i in range(3)] and 5 not in got


def test_quality_counts_match_brute_force(docs, none):
    for r in quality.judge_quality(docs.filter("doc_id is not null")).collect():
        text = TEXTS[r.doc_id] or ""
        words = re.findall("[^\x20\x09-\x0d]+", text)
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        twice = {w for w in windows if windows.count(w) > 1} if len(words) < 1000 else set()
        repeated = {i + k for i, w in enumerate(windows) if w in twice for k in range(8)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        lines = [line for line in text.split("\n") if line.strip(" \t\n\x0b\f\r")]
        assert (r.n_symbols, r.n_dup_lines) == (sum(map(text.count, "#*$%&|<>")), len(lines) - len(set(lines)))
        assert r.base_failed == (len(words) < 20) and r.kept == (not r.base_failed)
    assert quality.judge_quality(none).count() == 0


def test_symbols_and_repeated_lines_are_counted(spark):
    text = "a # b\n\n \na # b\nc|d <e>\na # b\n \nc|d <e> "
    (r,) = quality.judge_quality(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert (r.n_symbols, r.n_dup_lines) == (9, 2)


def test_rules_are_ordered_by_what_they_reject_for_their_cost(spark):
    rejections = [(frozenset("ab"), 50), (frozenset("b"), 5), (frozenset("c"), 20), (frozenset(), 900)]
    # Once a has run, b rejects 5 more rows only, so c goes before it.
    assert quality.best_order({"a": 1.0, "b": 1.5, "c": 1.0, "d": 0.1}, rejections) == ["a", "c", "b", "d"]
    assert sorted(quality.best_order({"a": 1.0, "b": 2.0}, [])) == ["a", "b"]
    sample = quality.text_counts(spark.createDataFrame([(i, " ".join(prose(i, 400))) for i in range(200)], "doc_id long, text string"))
    slow = F.length(F.regexp_replace("text", r"[^\p{L}]+", "")) > 0
    assert quality.cascade(sample, {"slow": slow, "fast": F.col("n_words") > 0}) == ["fast", "slow"]


def test_repeated_windows_and_junk_fail(spark):
    clean, loop = " ".join(prose(30, 60)), " ".join(prose(31, 10) * 4)
    frame = spark.createDataFrame([(1, clean), (2, loop), (3, clean.replace(" ", "$$ "))], "doc_id long, text string")
    got = {r.doc_id: r for r in quality.judge_quality(frame).collect()}
    assert got[2].n_repeat_words == 40 and got[2].base_failed
    assert got[1].kept and not got[3].kept and not got[3].base_failed


def test_urls(spark):
    pages = [(1, "https://a.example.net/en/1"), (2, "http://EXAMPLE.net/fr/"), (3, "https://x.org/fr/a?q#z"), (4, None),
             (5, "no address"), (6, "https://net"), (7, "https://badexample.com/de/1"), (8, "https://example.com/de/1")]
    frame = spark.createDataFrame(pages, "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge_urls(frame).collect()}
    assert got[1] == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert got[2] == ("example.net", "/fr/", "net/", "block")
    assert got[3] == ("x.org", "/fr/a", "org/fr/", "allow")
    assert got[4] == got[5] == ("", "", None, "allow")
    assert got[6][2] is None and got[7][2] is None and got[8][2:] == ("example.com/de/", "block")
    assert urls.judge_urls(frame.limit(0)).count() == 0


def test_pipeline_stages_keep_the_columns(spark, docs, items, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert set(docs.columns) < set(out.columns)
    kept = {r.doc_id for r in out.select("doc_id").collect()}
    assert {1, 4, 5, 12, 13, 14} <= kept and not kept & {2, 3, 6, 7, 8, 9, 11}
    assert out.filter(F.decode("decoded", "UTF-8") != F.coalesce("text", F.lit(""))).count() == 0
