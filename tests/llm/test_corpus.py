"""Corpus operators against brute force, round trips and held-out labels, on rows made up for the tests."""

import base64
import hashlib
import math
import random
import re
from collections import Counter

import pytest

from fundloom.llm import (
    domain_score, fingerprints, jaccard_join, language, mixing, outliers, packing, suffix_dedup, suffix_merge, warc_archive, weak_quality,
)
from fundloom.llm.statistics import describe
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, block string, quality string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abdeilmnorstu", k=pick.randint(2, 9))) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    base = prose(1, 120)
    changed = base.split()
    changed[60] = "changed"
    return {
        0: base, 1: " ".join(changed), 2: base, 3: None, 4: "", 5: " \n\t", 6: "one two", 7: "One TWO",
        8: prose(2, 3000), 9: "x" + base[100:400] + "é", 130: "ab " * 200, 131: "ab " * 150, 300: "é" * 60, 301: "é" * 61,
    }


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, None if i % 3 else "en", None if i % 2 else "s", 0, -1, "x", "y") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def without_repeats(texts: dict) -> dict:
    first, out = {}, {}
    for i, text in sorted(texts.items()):
        data = (text or "").encode()
        gone = set()
        for p in range(len(data) - 49):
            if first.setdefault(data[p : p + 50], i) < i:
                gone.update(range(p, p + 50))
        out[i] = bytes(b for p, b in enumerate(data) if p not in gone)
    return out


def test_repeats_are_cut_to_the_byte(documents, texts, empty):
    found = {r.doc_id: bytes(r.kept) for r in suffix_dedup.remove_repeats(documents).collect()}
    assert found == without_repeats(texts)
    assert suffix_dedup.remove_repeats(empty).count() == 0
    assert suffix_dedup.cut_repeats(documents).columns == documents.columns


def test_merged_shards_find_the_same_windows(monkeypatch):
    monkeypatch.setattr(suffix_merge, "SHARD_SYMBOLS", 200)
    pick = random.Random(3)
    strings = [bytes(pick.choices(b"ab", k=pick.randint(0, 40))) for _ in range(60)]
    owners = suffix_merge.np.array([pick.randint(0, 20) for _ in strings])
    least = {}
    for s, o in zip(strings, owners, strict=True):
        for p in range(len(s) - 7):
            least[s[p : p + 8]] = min(o, least.get(s[p : p + 8], o))
    wanted = {(i, p) for i, s in enumerate(strings) for p in range(len(s) - 7) if least[s[p : p + 8]] < owners[i]}
    assert set(zip(*map(list, suffix_merge.repeated_windows(strings, owners, 8)), strict=True)) == wanted


def test_near_duplicates_match_all_pairs(documents, texts, empty):
    upper = {i: i + 32 for i in range(65, 91)}
    sets = {}
    for i, text in texts.items():
        words = WORD.findall((text or "").translate(upper))
        sets[i] = {tuple(words[p : p + 5]) for p in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] & sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = jaccard_join.near_duplicate_groups(documents).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), group[i]) for i in sets}
    assert jaccard_join.near_duplicate_groups(empty).count() == 0


def test_archive_gives_records_back(spark, tmp_path):
    pages = [(1, "http://a", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://c", None), (4, "http://d", ""), (5, "http://e", "x")]
    warc_archive.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "a"))
    found = {r.page_id: r for r in warc_archive.read_archive(spark, str(tmp_path / "a")).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("revisit", 4), 4: ("response", None), 5: ("response", None)
    }
    for page_id, _, html in pages:
        data = (html or "").encode()
        assert found[page_id].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
    for r in warc_archive.original_records(spark, str(tmp_path / "a")).collect():
        head, block = bytes(r.record).split(b"\r\n\r\n", 1)
        assert int(re.search(rb"Content-Length: (\d+)$", head)[1]) == len(block) - 4


def test_seats_follow_highest_quotients(spark):
    weights = {1: 53_000.0, 2: 24_000.0, 3: 23_000.0, 4: 0.0, 5: 10.0}
    seats = dict.fromkeys(weights, 0)
    for _ in range(37):
        best = max(weights, key=lambda k: (weights[k] / (2 * seats[k] + 1), -k))
        seats[best] += 1
    shares = spark.createDataFrame([(k, w, 37) for k, w in weights.items()], "key long, weight double, seats long")
    assert {r.key: r.quota for r in mixing.apportion(shares, [], "key", "weight", "seats").collect()} == seats


def test_mix_stays_within_its_limits(documents, empty):
    rows = mixing.mix_sources(documents).collect()
    assert len(rows) == documents.count() and all(0 <= r.taken <= 2 * r.size for r in rows)
    assert abs(sum(r.taken for r in rows) - 1.5 * sum(r.size for r in rows)) <= 32
    assert mixing.mix_sources(empty).count() == 0


def test_packing_places_every_token_once(spark, empty):
    sizes = [(1, 20_000), (2, 512), (3, 1), (4, 0), (5, None), (6, 700), (6, 700)]
    rows = packing.pack_documents(spark.createDataFrame(sizes, "doc_id long, size long")).collect()
    assert sum(r.n_tokens for r in rows) == sum(n or 0 for _, n in sizes)
    used = {}
    for r in sorted((r for r in rows if r.sequence_id), key=lambda r: (r.sequence_id, r.position)):
        assert r.position == used.get(r.sequence_id, 0) and r.position + r.n_tokens <= r.sequence_length
        used[r.sequence_id] = r.position + r.n_tokens
    assert packing.pack_documents(empty).count() == 0


def test_fingerprints_measure_weighted_overlap(documents, texts, empty):
    rows = {r.doc_id: r for r in fingerprints.compare_edits(documents).collect()}
    assert rows[0].fingerprint == rows[2].fingerprint and rows[3].fingerprint == ""
    assert rows[2].near_next > 0.9 and rows[9].near_next < 0.2  # 2 is followed by a near copy, 9 by other prose
    cut = len(texts[0]) // 3
    edited = texts[0][: len(texts[0]) - cut] + texts[301][:cut]  # the last document is followed by the first
    assert rows[0].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert fingerprints.compare_edits(empty).count() == 0


def test_domain_scores_follow_full_counts(spark, monkeypatch):
    monkeypatch.setattr(domain_score, "BLOCK_BYTES", 100_000)
    rows = [(i, prose(i, 400) + " Same pair", i % 3 == 0) for i in range(400)] + [(None, "same pair", False)]
    table = spark.createDataFrame(rows, "doc_id long, text string, target boolean").withColumn("half", F.pmod(F.xxhash64("doc_id"), F.lit(2)))
    texts = [(r.doc_id, r.text.lower().split(), r.target, r.half) for r in table.collect()]
    names = {w for _, words, _, _ in texts for w in words}
    assert len(names) > 100_000
    models = {}
    for half in (0, 1):
        for kind in (True, False):
            chosen = [words for _, words, target, h in texts if h == half and (target or not kind)]
            models[half, kind] = Counter(x for words in chosen for x in [*words, *zip([None, *words], words, strict=False)])
    size = {k: sum(n for x, n in m.items() if isinstance(x, str)) for k, m in models.items()}

    def loss(words: list[str], half: int, kind: bool) -> float:
        model, scale = models[half, kind], size[half, True] / size[half, kind]
        bits = 0.0
        for before, word in zip([None, *words], words, strict=False):
            pair, alone = model[before, word] * scale, (model[word] * scale + 1) / (size[half, True] + len(names) + 1)
            bits -= math.log2((pair + 20 * alone) / (max(pair, model[before] * scale if before else 0) + 20))
        return bits / len(words)

    found = {r.doc_id: r for r in domain_score.score_domain(table, table.where("target")).collect()}
    assert len(found) == len(texts)
    for doc_id, words, _, half in texts:
        wanted = loss(words, 1 - half, True), loss(words, 1 - half, False)
        assert (found[doc_id].target_loss, found[doc_id].background_loss) == pytest.approx(wanted)


def test_small_groups_are_judged_by_their_own_fit(spark):
    plain = [(i, prose(i, 60), "en", "plain") for i in range(300)]
    shouted = [(1000 + i, prose(1000 + i, 60).upper(), "en", "shouted") for i in range(200)]
    odd = [(2000, prose(2000, 60).upper(), "en", "plain"), (2001, prose(2001, 60), "en", "shouted")]
    table = spark.createDataFrame([*plain, *shouted, *odd], "doc_id long, text string, lang string, source string")
    kept = {r.doc_id: r.kept for r in outliers.reject_outliers(table).collect()}
    assert not kept[2000] and not kept[2001]
    assert sum(kept.values()) > 490


def test_insults_reject_well_formed_texts():
    # The insults are made up for the test.
    clean = prose(5, 100)
    for insults in ("You idiot, you pathetic moron!", "Du Trottel, du Arschloch!", "Imbécile, espèce de connard!", "¡Imbécil, gilipollas!"):
        assert weak_quality.insult_vote(f"{clean}. {insults}") == -1
    assert weak_quality.insult_vote(clean) == weak_quality.insult_vote(None) == 1
    assert weak_quality.insult_vote(f"{clean} {clean} idiot {clean}") == 0


def test_no_text_is_lost_by_its_id(spark):
    different = [(None, prose(1, 100), "s"), (None, prose(2, 100), "s"), (7, prose(3, 100), "s"), (7, prose(4, 100), "s")]
    copies = [(9, prose(3, 100), "s"), (None, prose(1, 100), "s")]
    schema = "doc_id long, text string, source string"
    kept = jaccard_join.drop_near_duplicates(spark.createDataFrame(different + copies, schema)).collect()
    assert Counter(map(tuple, kept)) == Counter(different)
    drawn = mixing.draw_mix(spark.createDataFrame(different, schema)).collect()
    assert set(map(tuple, drawn)) == set(different) and len(drawn) == 6
    

def test_text_counts_include_the_first_repeat():
    text = "a b c d e\nx # a b c d e\na b c d e"
    assert describe(text)[:5] == (17, 17, 1, 1, 15)
    assert describe(None) == describe("") == (0,) * 8


def test_rules_scores_and_languages_accept_odd_rows(documents, empty):
    samples = language.language_samples(documents.where("lang = 'en'"))
    found = documents.select("doc_id", language.identify_language(F.col("text"), samples).alias("x")).collect()
    assert {r.doc_id for r in found if r.x.lang_pred == "und"} == {3, 4, 5}
    for table, n in ((documents, documents.count()), (empty, 0)):
        judged = outliers.reject_outliers(table).collect()
        assert len(judged) == n and not any(r.base_failed and r.kept for r in judged)
        assert weak_quality.classify_quality(table).count() == n
        scored = domain_score.score_domain(table, table.where("doc_id < 3")).collect()
        assert len(scored) == n and all((r.difference is None) == (r.n_words == 0) for r in scored)
