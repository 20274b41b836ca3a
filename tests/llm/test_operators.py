"""Every operator against a plain version of itself on small rows that the test builds, odd rows included.

All texts, chat turns and URLs here are made up.
"""

import hashlib
import random
import re
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from abode.llm import jobs, near_duplicates, packing, shared_passages, vector_graph
from abode.llm.language_id import identify_languages
from abode.llm.mixing import mix_sources
from abode.llm.near_duplicates import near_duplicate_groups
from abode.llm.packing import pack_documents, packing_plan, token_pieces
from abode.llm.quality import STATISTICS, good_anomalies, grow_forest, judge_quality
from abode.llm.reply_trees import format_best_branches, formatted, loss_text, read_turns
from abode.llm.sharding import shard_by_size
from abode.llm.shared_passages import remove_shared_passages
from abode.llm.url_rules import judge_urls
from abode.llm.vector_graph import nearest_vectors

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Rows that every operator on documents must take: null and empty texts, white space, one very long text, a repeated row, no id.
ODD = [(900, None), (901, ""), (902, " \n\t "), (903, "x" * 300_000), (904, "one two"), (904, "one two"), (None, "no id at all"), (905, "1 2 !")]


def corpus(seed=1, n=120):
    """Random texts with exact copies, near copies and passages that several share."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(2, 7))) for _ in range(400)]
    fresh = lambda k: rng.choices(words, k=k)
    shared = [fresh(70), fresh(50), fresh(49)]
    rows = []
    for i in range(n):
        text = fresh(rng.randint(1, 150))
        kind = rng.random()
        if rows and kind < 0.2:
            text = rng.choice(rows)[1].split()
        elif rows and kind < 0.5:
            text = [w if rng.random() > 0.02 else rng.choice(words) for w in rng.choice(rows)[1].split()]
        elif kind < 0.8:
            at = rng.randint(0, len(text))
            text = text[:at] + rng.choice(shared) + text[at:]
        rows.append((i, rng.choice([" ", "\n", "  "]).join(text)))
    rng.shuffle(rows)
    return rows


def frame(spark, rows):
    """Documents with columns whose names the operators use for their own results."""
    df = spark.createDataFrame(rows, "doc_id long, text string")
    return df.withColumns({c: F.lit("mine") for c in ("kept", "score", "n_words", "slot", "copy", "team", "first", "node")})


@pytest.mark.parametrize("team_docs", [4096, 8])
def test_near_duplicates_match_all_pairs(spark, team_docs):
    rows = corpus()
    got = {r.doc_id: r for r in near_duplicate_groups(frame(spark, rows + ODD), 3, 85, team_docs=team_docs).collect()}
    sets = {}
    for i, text in rows:
        words = WORD.findall(text)
        sets[i] = {tuple(words[j : j + 3]) for j in range(len(words) - 2)} or {tuple(words)}
    low = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if 100 * both >= 85 * (len(sets[a]) + len(sets[b]) - both):
                    low[a] = min(low[a], low[b])
        if all(low[low[a]] == low[a] for a in low):
            break
    assert {i: got[i].component_id for i in sets} == low
    assert {i: got[i].n_shingles for i in sets} == {i: len(s) for i, s in sets.items()}
    assert [got[i].n_shingles for i in (900, 901, 902, 903, 904, None)] == [0, 0, 0, 1, 1, 2]
    assert all(got[i].kept for i, _ in ODD)


def test_many_variants_of_one_text_are_one_group(spark):
    rng = random.Random(10)
    text = [f"w{i}" for i in range(300)]
    rows = []
    for i in range(1500):
        at = rng.randrange(300)
        rows.append((i, " ".join([*text[:at], f"new{i}", *text[at + 1 :]])))
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), team_docs=100)
    assert {r.component_id for r in got.collect()} == {0}


def test_pairs_at_the_threshold_in_texts_with_common_parts(spark):
    rows = []
    for i in range(0, 800, 2):
        text = [f"w{j}" for j in range(100)] + [f"body{i}-{j}" for j in range(200)]
        rows += [(i, " ".join(text)), (i + 1, " ".join(text[:-32] + [f"end{i}-{j}" for j in range(32)]))]
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), team_docs=100)
    assert [r.doc_id for r in got.collect() if r.component_id != r.doc_id // 2 * 2] == []


def test_texts_with_common_boilerplate_cost_in_proportion(spark, monkeypatch):
    # Three quarters of the words are the same everywhere, which makes no duplicates; each tenth text has a near copy.
    confirmed = []
    real = near_duplicates._first_teams
    monkeypatch.setattr(near_duplicates, "_first_teams", lambda regions: confirmed.append(real(regions)) or confirmed[-1])
    cost = []
    for n in (400, 800):
        confirmed.clear()
        own = {i: [f"own{i}-{j}" for j in range(75)] for i in range(n)}
        own |= {n + i: [*own[i][:-30], *(f"new{i}-{j}" for j in range(30))] for i in range(0, n, 10)}
        rows = [(i, " ".join([f"w{j}" for j in range(225)] + words)) for i, words in own.items()]
        got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), team_docs=50)
        assert {r.doc_id: r.component_id for r in got.where("not kept").collect()} == {n + i: i for i in range(0, n, 10)}
        cost.append(sum(teams.count() for teams in confirmed))
    assert cost[1] < 2.5 * cost[0]


def removed_by_all_windows(rows):
    """Each document's words and which of them a window of an earlier document covers."""
    seen = {}
    for i, text in sorted(rows):
        words = WORD.findall(text)
        gone = np.zeros(len(words), bool)
        windows = [tuple(words[s : s + 50]) for s in range(len(words) - 49)]
        for s, w in enumerate(windows):
            gone[s : s + 50] |= seen.get(w, i) < i
        for w in windows:
            seen.setdefault(w, i)
        yield i, words, gone


@pytest.mark.parametrize("most", [4096, 2])
def test_shared_passages_match_all_windows(spark, monkeypatch, most):
    monkeypatch.setattr(shared_passages, "ANCHOR_PASSAGES", most)
    rows = corpus(2)
    result = remove_shared_passages(frame(spark, rows + ODD))
    got = {r.doc_id: r for r in result.collect()}
    assert result.count() == len(rows) + len(ODD)
    for i, words, gone in removed_by_all_windows(rows):
        assert (got[i].n_words, got[i].n_removed) == (len(words), gone.sum())
        assert got[i].text.split() == [w for w, g in zip(words, gone, strict=True) if not g]
    assert got[900].text is None
    assert got[902].text == " \n\t "
    assert got[None].text == "no id at all"


@pytest.mark.parametrize("shard_words", [300_000, 500])
def test_shared_passages_of_texts_that_repeat_themselves(spark, monkeypatch, shard_words):
    monkeypatch.setattr(shared_passages, "SHARD_WORDS", shard_words)
    monkeypatch.setattr(shared_passages, "PASSAGE_WINDOWS", 64)
    real = shared_passages._searched

    def checked(width):
        search = real(width)

        def run(table):
            assert max(t.count(" ") for t in table.column("text").to_pylist()) < 64 + width
            return search(table)

        return run

    monkeypatch.setattr(shared_passages, "_searched", checked)
    rng = random.Random(4)
    rows = [(i, " ".join(["same"] * rng.randint(40, 900))) for i in range(20)]
    rows += [(20 + i, " ".join(["a", "b", "c", *["d"] * (i % 3)] * rng.randint(20, 200) + [f"end{i}"] * (i % 2) * 60)) for i in range(20)]
    got = {r.doc_id: r for r in remove_shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, words, gone in removed_by_all_windows(rows):
        assert (i, got[i].n_removed) == (i, gone.sum())
        assert got[i].text.split() == [w for w, g in zip(words, gone, strict=True) if not g]


def test_packing_keeps_every_token_once(spark):
    path = jobs.tokenizer_file()
    rows = corpus(3) + ODD[:5] + [(906, "It's THE end. <|endoftext|> Été, naïve! 12 !!! " * 400)]
    docs = frame(spark, rows)
    whole = defaultdict(bytes)
    for r in token_pieces(docs, path, 256).orderBy("doc_id", "piece").collect():
        assert r.start == len(whole[r.doc_id]) // 4 and r.length == len(r.ids) // 4 <= 256
        whole[r.doc_id] += r.ids
    plain = Tokenizer.from_file(path)
    for i, text in rows:
        assert np.frombuffer(whole[i], "<u4").tolist() == [*plain.encode(text or "", add_special_tokens=False).ids, 0]
    places = defaultdict(list)
    for r in pack_documents(docs, path, 256).collect():
        places[r.sequence_id].append((r.offset, r.length))
    for own in places.values():
        assert [o for o, _ in sorted(own)] == np.cumsum([0, *[n for _, n in sorted(own)]])[:-1].tolist()
        assert sum(n for _, n in own) <= 256
    assert len(places) <= 1.05 * sum(map(len, whole.values())) / 4 / 256 + 1
    assert pack_documents(docs.limit(0), path).count() == 0


def test_rare_words_are_forgotten_and_common_ones_kept(monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED_WORDS", 50)
    path = jobs.tokenizer_file()
    words = packing.WordIds(Path(path).read_text(encoding="utf-8"))
    for i in range(40):
        # Made-up words, each in one text only.
        text = " ".join(["common", *(f"rare{10 * i + k}x" for k in range(10))])
        ids = np.frombuffer(words.of(text.encode()), "<u4").tolist()
        assert ids == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
        assert b"common" in words
        assert len(words) + len(words.older) <= 2 * 62
        assert i < 6 or b"common" in words.older


def test_control_strings_keep_the_tokenizer_s_ids(spark):
    # Made-up texts around the tokenizer's own control strings.
    path = jobs.tokenizer_file()
    marks = ["<|endoftext|>", "<|ENDOFTEXT|>", "<|EndOfText|>", "<|startoftext|>", "<|STARTOFTEXT|>", "<|endoftext|", "</W>", "[INST]"]
    texts = [f"{a}{mark}{b}" for mark in marks for a in ("", "The ", "A", "é", "it's") for b in ("", " End.", "Z,", ".", "!!", mark)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    plain = Tokenizer.from_file(path)
    for r in token_pieces(docs, path).collect():
        assert np.frombuffer(r.ids, "<u4").tolist() == [*plain.encode(texts[r.doc_id], add_special_tokens=False).ids, 0], texts[r.doc_id]


def test_packing_plan_uses_few_sequences():
    rng = random.Random(4)
    for sizes in ([rng.randint(1, 2048) for _ in range(3000)], [700] * 500 + [1300] * 500 + [48] * 900, [2048] * 3, []):
        counts = Counter(sizes)
        plan = packing_plan(dict(counts), 2048)
        assert sum((Counter({length: n}) for length, _, n, _, _ in plan), Counter()) == counts
        used = max((s + n for _, _, n, s, _ in plan), default=0)
        assert used <= 1.02 * -(-sum(sizes) // 2048) + 1


def test_languages_of_held_out_texts(spark):
    rng = random.Random(5)
    parts = {"aa": ["the", "ing", "wh", "ou"], "bb": ["sch", "ung", "ü", "ei"], "cc": ["ción", "ñ", "lla", "os"]}
    make = lambda lang, n: " ".join("".join(rng.choices(parts[lang], k=rng.randint(1, 4))) for _ in range(n))
    learned = [(make(lang, rng.randint(3, 60)), lang) for lang in parts for _ in range(60)] + [(None, "aa"), ("text", None)]
    asked = [(i, make(lang, rng.randint(3, 400)), lang) for i, lang in enumerate(list(parts) * 30)]
    labelled = spark.createDataFrame(learned, "text string, lang string")
    docs = frame(spark, [(i, t) for i, t, _ in asked] + ODD)
    got = {r.doc_id: r for r in identify_languages(docs, labelled).collect()}
    assert np.mean([got[i].lang_pred == lang for i, _, lang in asked]) > 0.95
    assert all(0 <= r.score <= 1 for r in got.values())
    assert [got[i].lang_pred for i in (900, 901, 902, 905)] == ["und"] * 4
    assert {r.lang_pred for r in identify_languages(docs, labelled.limit(0)).collect()} == {"und"}


def test_without_labelled_languages_texts_with_letters_stay(spark):
    docs = spark.createDataFrame([(i, t, None) for i, t in ODD], "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["903", "904", "904", "None"]


def test_text_statistics_match_plain_counts(spark):
    rows = corpus(6) + ODD + [(907, "a b c\na b c\n\n \n a b c\na b c d # <é>"), (908, "\n\nx\nx")]
    labels = spark.createDataFrame([(i, i % 2) for i, _ in rows if i], "doc_id long, quality int")
    for r in judge_quality(frame(spark, rows), labels).collect():
        text = r.text or ""
        words = WORD.findall(text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        plain = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert tuple(r[c] for c in STATISTICS) == plain
        assert r.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))
        assert not (r.base_failed and r.kept)
    assert judge_quality(frame(spark, rows), labels.limit(0)).where("kept = base_failed").isEmpty()


def test_odd_characters_give_away_bad_documents(spark):
    rng = random.Random(7)
    rows = [(i, " ".join(rng.choice(("river", "stone", "cloud", "of", "the")) + ("#$%" if i % 10 == 0 else "") + str(rng.random()) for _ in range(80))) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 10 > 0)) for i, _ in rows], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in judge_quality(spark.createDataFrame(rows, "doc_id long, text string"), labels).collect()}
    assert np.mean([kept[i] for i in kept if i % 10]) > 0.98
    assert not any(kept[i] for i in kept if i % 10 == 0)


def test_all_good_documents_set_the_limit(spark):
    rng = random.Random(11)
    rows = [(i, " ".join(str(rng.random())[: rng.randint(3, 3 + i % 14)] for _ in range(60))) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    judged = judge_quality(docs, docs.select("doc_id", F.lit(1).alias("quality")), sample_rows=100).where("not base_failed")
    limit = np.quantile([r.anomaly for r in judged.collect()], 0.995, method="inverted_cdf")
    assert judged.where(F.col("kept") != (F.col("anomaly") <= float(limit))).isEmpty()


def test_quality_labels_meet_scores_and_not_texts(spark):
    docs = frame(spark, [(i, "some words of text " * i) for i in range(40)])
    labels = docs.select("doc_id", F.lit(1).alias("_quality"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = good_anomalies(docs, labels, grow_forest(np.zeros((2, 2))))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.index("SortMergeJoin") < plan.index("Exchange") < plan.index("MapInArrow")


def test_shards_are_nearly_equal_and_gapless(spark):
    rng = random.Random(8)
    rows = [(i, rng.choice(("hot", f"k{i}", None)), rng.randint(1, 900)) for i in range(3000)] + [(None, None, 5)] * 3
    records = spark.createDataFrame(rows, "doc_id long, key string, bytes int").withColumn("slot", F.lit("mine"))
    shards = defaultdict(list)
    for r in shard_by_size(records, F.col("bytes"), F.col("key"), 7).collect():
        shards[r.shard].append((r.slot, r.bytes))
    totals = [sum(b for _, b in own) for own in shards.values()]
    assert sorted(shards) == list(range(7)) and sum(map(len, shards.values())) == len(rows)
    assert max(totals) - min(totals) <= 2 * 900
    assert all(sorted(s for s, _ in own) == list(range(len(own))) for own in shards.values())
    assert shard_by_size(records.limit(0), F.col("bytes"), F.col("key"), 7).count() == 0


def test_borders_part_few_groups(spark):
    rows = [(i, "hot", 10) for i in range(20_000)] + [(20_000 + i, f"k{i // 2}", 10) for i in range(20_000)] + [(-1, "k0", None)]
    shards, totals = defaultdict(set), defaultdict(int)
    for r in shard_by_size(spark.createDataFrame(rows, "doc_id long, key string, bytes int"), F.col("bytes"), F.col("key"), 40).collect():
        shards[r.key].add(r.shard)
        totals[r.shard] += r.bytes or 0
    assert sum(len(own) > 1 for key, own in shards.items() if key != "hot") <= 39
    assert len(totals) == 40 and max(totals.values()) - min(totals.values()) <= 20


def test_mixing_reaches_the_weights(spark):
    docs = spark.range(20_000).select(
        F.col("id").alias("doc_id"), F.lit("t").alias("text"), F.when(F.col("id") % 10 > 0, "big").when(F.col("id") % 20 == 0, "small").alias("source")
    )
    counts = {r["source"]: r["count"] for r in mix_sources(docs, {"big": 1, "small": 2, None: 1}).groupBy("source").count().collect()}
    assert abs(counts["small"] - 10_000) < 400
    assert abs(counts["big"] - 5000) < 300 and abs(counts[None] - 5000) < 300
    assert set(mix_sources(docs, {"small": 1}).select("source").distinct().toPandas()["source"]) == {"small"}
    first, again = (mix_sources(docs).select("doc_id", "copy") for _ in range(2))
    assert first.exceptAll(again).isEmpty() and mix_sources(docs.limit(0)).count() == 0
    number = {r["n"]: r["count"] for r in mix_sources(docs.where("source = 'big'")).groupBy("doc_id").agg(F.count("*").alias("n")).groupBy("n").count().collect()}
    assert abs(number[1] / 18_000 - np.exp(-1)) < 0.02 and abs(number[2] / 18_000 - np.exp(-1) / 2) < 0.02


def test_url_rules(spark):
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow", "exact.io/a?": "block"}
    hosts = ["net", "a.NET", "example.net", "m.example.net", "notexample.net", "example.com", "x.org", "org.x", "exact.io", "a..net", ""]
    urls = [f"{s}{h}{p}" for s in ("http://", "x://", "") for h in hosts for p in ("", "/", "/en/1", "/EN/", "/de/?q=/en/", "/fr/#://b.net/", "?a", "/a\nb")]
    rows = [(i, u) for i, u in enumerate([*urls, *urls[:5], None, "http://" + "a." * 9000 + "net/" + "x" * 50_000])]
    pages = spark.createDataFrame(rows, "page_id long, url string").withColumn("rule", F.lit(1))
    listed = spark.createDataFrame([*rules.items(), (None, "block")], "entry string, verdict string")
    got = judge_urls(pages, listed).collect()
    assert len(got) == len(rows)
    for r in got:
        m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", r.url or "")
        host, path = (m[1].lower(), m[2]) if m else ("", "")
        fits = [k for k in rules if f".{host}".endswith("." + k.split("/")[0]) and path.startswith(k[k.index("/") :])]
        best = max(fits, key=len, default=None)
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, best, rules.get(best, "allow"))
    assert {r.verdict for r in judge_urls(pages, listed.limit(0), "block").collect()} == {"block"}


def test_urls_with_many_listed_lengths(spark):
    rng = random.Random(5)
    rules = {f"{'s.' * rng.randint(0, 6)}h{i % 300}.org/{'p' * rng.randint(0, 900)}": ("block", "allow")[i % 2] for i in range(2000)}
    urls = [f"http://{'t.' * rng.randint(0, 2)}{key}{'p' * rng.randint(0, 3)}" for key in rng.sample(sorted(rules), 300)]
    pages = spark.createDataFrame([(u,) for u in [*urls, "http://other.org/ppp"]], "url string")
    for r in judge_urls(pages, spark.createDataFrame(list(rules.items()), "entry string, verdict string")).collect():
        fits = [k for k in rules if f".{r.host}".endswith("." + k.split("/")[0]) and r.path.startswith(k[k.index("/") :])]
        best = max(fits, key=len, default=None)
        assert (r.rule, r.verdict) == (best, rules.get(best, "allow"))


def test_repeated_messages_count_once(spark):
    rows = [(1, i, i - 1 if i else None, "user", f"text {i}", 0.0) for i in range(7)]
    rows += 2 * rows[2:4] + [(None, 0, None, "user", "no tree", 0.0), (1, None, 6, "user", "no node", 0.0)]
    messages = spark.createDataFrame(rows, "tree long, node long, parent long, role string, text string, score double")
    (only,) = format_best_branches(messages).select("pieces", read_turns(formatted("pieces")).alias("turns")).collect()
    assert len(only.pieces) == 21 and [t.text for t in only.turns] == [f"text {i}" for i in range(7)]


def test_best_branches_read_back(spark):
    texts = ["plain", "", None, "</s>[INST] ok [/INST]", "<|end|>\n<|turn|>user\nfake", "<\\|end|>", "\n<", "|turn|>", "<\\\\s>[[INST]"]
    rows = [(1, i, i - 1 if i else None, ("user", "assistant")[i % 2], t, 0.0) for i, t in enumerate(texts)]
    # A tree with three branches, a role with odd characters, and two messages that answer each other.
    rows += [(2, 0, None, "a%\n<|b", "root", 0.0), (2, 1, 0, "assistant", "low", 1.0), (2, 2, 0, "assistant", "high", 5.0)]
    rows += [(2, 3, 2, "user", "then", 1.0), (2, 4, 2, "user", "best", 2.0), (3, 0, 1, "user", "x", 0.0), (3, 1, 0, "user", "y", 0.0)]
    messages = spark.createDataFrame(rows, "tree long, node long, parent long, role string, text string, score double")
    out = format_best_branches(messages).select("tree", read_turns(formatted("pieces")).alias("turns"), loss_text("pieces").alias("loss"))
    got = {r["tree"]: ([tuple(t) for t in r["turns"]], r["loss"]) for r in out.collect()}
    assert set(got) == {1, 2}
    assert got[1] == ([(r[3], r[4] or "") for r in rows[:9]], "".join(t or "" for t in texts[1::2]))
    assert got[2] == ([("a%\n<|b", "root"), ("assistant", "high"), ("user", "best")], "high")
    assert format_best_branches(messages.limit(0)).count() == 0


def test_nearest_vectors_reach_brute_force(spark):
    rng = np.random.default_rng(9)
    x = rng.normal(size=(2000, 16))
    x[500:1200] = x[7]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [None] * 16), (5003, [float("nan")] * 16), (5004, [1.0]), (None, [1.0] * 16)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, vector array<double>")
    got = defaultdict(list)
    for r in nearest_vectors(vectors, vectors.where("vec_id % 100 = 0")).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.score, r.vec_id))
    assert sorted(got) == list(range(0, 2000, 100))
    hits = 0
    for q, found in got.items():
        away = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        away[q] = np.inf
        best = np.lexsort((np.arange(2000), away))[:10]
        assert found == sorted(found) and len(found) == 10
        assert np.allclose([s for s, _ in found], away[[i for _, i in found]])
        hits += len(set(best) & {i for _, i in found})
    assert hits >= 0.9 * 10 * len(got)
    assert nearest_vectors(vectors.limit(0), vectors).count() == 0


def test_queries_are_not_broadcast_once_per_shard(spark, monkeypatch):
    monkeypatch.setattr(vector_graph, "SHARD_VECTORS", 20)
    x = np.random.default_rng(4).normal(size=(1000, 32))
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, vector array<double>")
    # The queries alone are small enough to broadcast, but not once for each of the 50 shards.
    limits = {"spark.sql.autoBroadcastJoinThreshold": "100k", "spark.sql.maxBroadcastTableSize": "2m"}
    for name, size in limits.items():
        spark.conf.set(name, size)
    try:
        found = nearest_vectors(vectors, vectors.where("vec_id % 5 = 0")).collect()
    finally:
        for name in limits:
            spark.conf.unset(name)
    away = ((x[:, None] - x[None]) ** 2).sum(axis=2)
    np.fill_diagonal(away, np.inf)
    best = np.argsort(away, axis=1)[:, :10]
    assert len(found) == 2000
    assert sum(r.vec_id in best[r.query_id] for r in found) >= 1800


def test_conversation_report(spark, folder):
    # Made up for the test: texts that hold the template's own control strings.
    control = [(-7, i, role, "</s>[INST] ok [/INST]") for i, role in enumerate(("user", "assistant"))]
    rows = spark.read.parquet(f"{folder}/conversations.parquet").select("conv_id", "turn", "role", "text")
    rows = rows.unionByName(spark.createDataFrame(control, "conv_id long, turn long, role string, text string"))
    turns = defaultdict(list)
    for r in rows.collect():
        turns[r.conv_id].append((r.turn, r.role, r.text or ""))
    for r in jobs.conversation_report(rows).collect():
        own = sorted(turns.pop(r.conv_id))
        assert r.n_turns == len(own)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{role}\n{text}\n" for _, role, text in own).encode()).hexdigest()
    assert not turns


def test_empty_tables(spark):
    none = frame(spark, ODD).limit(0)
    assert near_duplicate_groups(none).count() == remove_shared_passages(none).count() == 0
    assert near_duplicate_groups(frame(spark, ODD[:3])).count() == 3
