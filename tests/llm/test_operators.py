"""Each corpus operator against a plain version over small rows, odd ones and an empty table included."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from tunestack.llm import bpe, columns, fingerprints, langid, line_dedup, ngram_join, packing, quality, suffix_dedup, token_files, toxicity

WHITE = " \t\n\x0b\f\r"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def by_id(df) -> dict:
    out = {r["doc_id"]: r.asDict() for r in df.collect()}
    assert len(out) == df.count()
    return out


def sha(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def test_line_dedup(rows, corpus, nothing):
    holders = defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders[line.strip(WHITE).translate(LOWER)].add(doc_id)
    got = by_id(line_dedup.drop_repeated_lines(corpus))
    dropped = 0
    for doc_id, text, *_ in rows:
        keep = []
        for line in (text or "").split("\n"):
            key = line.strip(WHITE).translate(LOWER)
            if len(key) < 20 or len(holders[key]) < 3 or doc_id == max(holders[key]):
                keep.append(line)
        assert got[doc_id]["text"] == "\n".join(keep)
        assert got[doc_id]["n_lines"] == (text or "").count("\n") + 1
        dropped += got[doc_id]["n_dropped"]
    assert dropped > 10 and got[rows[0][0]]["source"] == "host"
    assert line_dedup.drop_repeated_lines(nothing).isEmpty()


def test_line_index_levels(spark):
    index = line_dedup.LineIndex(min_docs=2, fan_in=2)
    for batch in ([(1, 1, 90), (2, 2, 90), (1, 1, 80)], [(1, 1, 70), (2, 2, 60)], [(3, 3, 50)]):
        index.add(spark.createDataFrame(batch, "h1 long, h2 long, doc_id long"))
    assert [len(level) for level in index.levels] == [1, 1]  # two runs were merged into one of the next level
    assert sorted(map(tuple, index.repeated().collect())) == [(1, 1, 90), (2, 2, 90)]


def test_quality(spark, rows, corpus, nothing):
    got = by_id(quality.judge_quality(corpus))
    for doc_id, text, *_ in rows:
        words = WORD.findall(text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        again = {i + j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if x.strip(WHITE)]
        want = {"n_words": len(words), "word_chars": sum(map(len, words)), "n_repeat_words": len(again),
                "n_symbols": sum(c in "#*$%&|<>" for c in text or ""), "n_dup_lines": len(lines) - len(set(lines)),
                "base_failed": len(words) < 50 or len(again) * 2 > len(words)}
        assert {k: got[doc_id][k] for k in want} == want
    assert quality.judge_quality(nothing).isEmpty()


def test_common_lines_leave_and_deplete(spark):
    menu, legal = "Home News Contact " * 12, "All rights reserved by the makers of this test " * 5
    own = [" ".join(f"w{i}x{j}" for j in range(60)) for i in range(30)]
    texts = [f"{menu}\n{text}" for text in own] + [f"{menu}\n{legal}\nend {i}" for i in range(12)]
    docs = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    got = by_id(quality.judge_quality(docs, min_line_docs=10, max_repeat_percent=100))
    assert all(got[i]["kept"] and got[i]["text"] == own[i] for i in range(30))
    assert not any(got[i]["kept"] for i in range(30, 42))
    copies = spark.createDataFrame([(i, f"{own[0]}\n{own[1]}", "a") for i in range(20)], "doc_id long, text string, source string")
    assert all(r["kept"] and r["text"] for r in by_id(quality.judge_quality(copies, min_line_docs=10)).values())


def test_pages_of_nothing_but_furniture_are_rejected(spark):
    menu, footer = "Home News Contact " * 12, "All rights reserved by the makers of this test " * 5
    own = [" ".join(f"w{i}x{j}" for j in range(60)) for i in range(30)]
    pages = [f"{menu}\n{text}\n{footer}" for text in own] + [f"{menu}\n{footer}\nend {i}" for i in range(60)]
    article = [" ".join(f"a{i}x{j}" for j in range(30)) for i in range(5)]
    texts = pages + ["\n".join([*article, f"copy {i}"]) for i in range(40)]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, source string")
    got = by_id(quality.judge_quality(docs, min_line_docs=10, max_repeat_percent=100))
    assert all(got[i]["kept"] and got[i]["text"] == own[i] for i in range(30))
    assert not any(got[i]["kept"] for i in range(30, 90))
    # By its lines, an article that the host repeats with small changes looks like such pages, and goes as well.
    assert not any(got[i]["kept"] for i in range(90, 130))


def _judged(rows, min_line_docs=5, max_host_percent=10, min_left_percent=30):
    """Verdict and text of each document, from sets of whole texts that hold a line."""
    holders, hosts = defaultdict(set), defaultdict(set)
    for _, text, host in rows:
        for line in (text or "").split("\n"):
            if line.strip(WHITE):
                holders[host, line.strip(WHITE).translate(LOWER)].add(text)
                hosts[host].add(text)
    out = {}
    for doc_id, text, host in rows:
        text = text or ""
        words = WORD.findall(text)
        windows = Counter(zip(words, words[1:], words[2:]))
        again = {i + j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in range(3)}
        keep, gone = [], 0
        for line in text.split("\n"):
            n = len(holders[host, line.strip(WHITE).translate(LOWER)])
            if n > min_line_docs and n * 100 > max_host_percent * len(hosts[host]):
                gone += len(line.strip(WHITE))
            else:
                keep.append(line)
        failed = len(words) < 50 or len(again) * 2 > len(words)
        out[doc_id] = not failed and not (gone and (len(text) - gone) * 100 < len(text) * min_left_percent), "\n".join(keep)
    return out


def test_quality_verdicts_against_plain_python(spark):
    rng = np.random.default_rng(8)
    shared = [" ".join(f"s{i}x{j}" for j in range(25)) for i in range(12)]
    rows = []
    for i in range(300):
        host = ("a", "b", None)[i % 3]
        lines = [" " + shared[k].upper() if k % 2 else shared[k] for k in np.flatnonzero(rng.random(12) < (0.5, 0.08, 0.02)[i % 3])]
        lines += [" ".join(f"w{i}x{j}" for j in range(rng.integers(0, 60)))]
        rows.append((i, "\n".join(lines), host))
    rows += [(400 + i, "\n".join([*shared[:4], f"stub {i}"]), "stubs") for i in range(200)]  # a host of nothing but stub pages
    rows += [(700, None, "a"), (701, "x " * 90_000 + "\n" + shared[0], "a")]
    docs = spark.createDataFrame(rows + rows[:40] + rows[300:310], "doc_id long, text string, source string")  # with repeated rows
    want = _judged(rows)
    found = quality.judge_quality(docs).collect()
    assert len(found) == docs.count()
    assert {r["doc_id"]: (r["kept"], r["text"]) for r in found} == want
    assert not any(want[400 + i][0] for i in range(200)) and any(kept for kept, _ in want.values())


def test_common_lines_on_a_small_host(spark):
    menu, quoted = "Home News Contact", "This line stands in one text with many copies and is quoted once."
    own = [" ".join(f"w{i}x{j}" for j in range(60)) for i in range(42)]
    texts = [f"{menu}\n{text}" for text in own[:40]] + [f"{quoted}\n{own[40]}"] * 20 + [f"{quoted}\n{own[41]}"]
    docs = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    got = by_id(quality.judge_quality(docs))
    assert all(r["kept"] for r in got.values())
    assert [got[i]["text"] for i in range(61)] == own[:40] + texts[40:]


def test_fingerprints(spark, rows, corpus, nothing):
    got = by_id(fingerprints.fingerprint_edits(corpus))
    falling = sorted(rows, reverse=True, key=lambda r: r[0])
    same = defaultdict(set)
    for (doc_id, text, *_), following in zip(falling, falling[1:] + falling[:1]):
        text, third = text or "", len(text or "") // 3
        edited = text[:len(text) - third] + (following[1] or "")[:third]
        assert got[doc_id]["edited_sha256"] == sha(edited.encode()) and got[doc_id]["n_chars"] == len(text)
        assert 0 <= got[doc_id]["near_next"] <= 1
        same[text].add(got[doc_id]["fingerprint"])
    assert all(len(x) == 1 for x in same.values())
    assert fingerprints.fingerprint_edits(nothing).isEmpty()


def test_short_texts_stay_like_their_edited_version(spark):
    texts = [" ".join(f"w{i:02}x{j:02}" for j in range(15)) for i in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert all(r["near_edited"] > 0 for r in fingerprints.fingerprint_edits(docs).collect())


def test_winnowing_selects_the_rightmost_least_hash(spark):
    text = " ".join("abcabcbbacabcabcaabbccabcab")
    row = spark.range(1).select(
        fingerprints.winnow(F.lit(text), 2, 4).alias("marks"),
        F.transform(columns.words(F.lit(text)), lambda w, i: F.get(columns.words(F.lit(text)), i + 1)).alias("after")).first()
    words = text.split()
    hashes = [r[0] >> 20 for r in spark.createDataFrame(list(zip(words, words[1:])), "a string, b string").select(
        F.xxhash64("a", "b")).collect()]
    want = []
    for start in range(len(hashes) - 3):
        best = min(range(start, start + 4), key=lambda i: (hashes[i], -i))
        if best not in want:
            want.append(best)
    assert [fingerprints.PLACES - (x & fingerprints.PLACES) for x in row["marks"]] == want


def test_token_files(spark, rows, corpus, nothing, tokenizer_dir, tmp_path):
    from tokenizers import Tokenizer

    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    files = token_files.write_token_files(corpus, path, str(tmp_path))
    got, start = by_id(token_files.read_token_files(files)), 0
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert got[doc_id] == {"doc_id": doc_id, "start": start, "n_tokens": len(ids), "ids_crc32": zlib.crc32(ids.tobytes())}
        start += len(ids)
        file = [f for f in files.collect() if f["first_doc_id"] <= doc_id][-1]["file"] if doc_id % 7 == 0 else None
        if file:
            with open(file, "rb") as stream:
                assert token_files.TokenFile(stream).read(doc_id).tolist() == ids.tolist()
    assert token_files.token_file_round_trip(nothing, path).isEmpty()


def test_packing(rows, corpus, nothing, tokenizer_dir):
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    pieces = packing.pack_documents(corpus, path, capacity=256).collect()
    bins, sizes = defaultdict(list), Counter()
    for p in pieces:
        bins[p["sequence_id"]].append((p["offset"], p["length"]))
        sizes[p["doc_id"]] += p["length"]
        assert p["piece"] == 0 or p["length"] == 256
    for places in bins.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 256
    assert set(sizes) == {r[0] for r in rows}
    gaps: list[int] = []  # first-fit decreasing, for comparison
    for length in sorted((p["length"] for p in pieces), reverse=True):
        place = next((i for i, gap in enumerate(gaps) if gap >= length), None)
        if place is None:
            gaps.append(256 - length)
        else:
            gaps[place] -= length
    assert len(bins) <= len(gaps)
    assert packing.pack_documents(nothing, path).isEmpty()


def test_packing_swaps_the_smallest_for_two():
    counts = np.zeros(11, np.int64)
    counts[[6, 3, 2]] = 1, 1, 2
    plan = packing.plan_bins(counts, 10)  # 6 + 3 leaves a gap of 1, which 6 + 2 + 2 fills
    assert sorted(length for length, _, sequence, _ in plan.tolist() if sequence == 0) == [2, 2, 6]


def test_bpe(rows, corpus, nothing, tokenizer_dir):
    import tiktoken

    path = f"{tokenizer_dir}/byte_bpe_multi_50k.tiktoken"
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    plain = tiktoken.Encoding("test", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    got = by_id(bpe.encode_and_decode(corpus, path))
    for doc_id, text, *_ in rows:
        ids = plain.encode_ordinary(text or "")
        assert got[doc_id] == {"doc_id": doc_id, "n_tokens": len(ids), "ids_sha256": sha(",".join(map(str, ids)).encode()),
                               "decoded_sha256": sha((text or "").encode())}
    assert bpe.encode_and_decode(nothing, path).isEmpty()


def test_perfect_hash():
    keys = [str(i).encode() for i in range(3000)]
    table = bpe.PerfectHash(keys)
    assert [table.find(k) for k in keys] == list(range(3000)) and table.find(b"other") == -1
    assert bpe.PerfectHash([]).find(b"x") == -1


def test_near_duplicates(rows, corpus, nothing):
    sets = {}
    for doc_id, text, *_ in rows:
        words = WORD.findall((text or "").translate(LOWER))
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {d: d for d in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                old, new = sorted((group[a], group[b]), reverse=True)
                group = {d: new if g == old else g for d, g in group.items()}
    got = by_id(ngram_join.near_duplicate_groups(corpus))
    assert {d: (r["n_shingles"], r["component_id"]) for d, r in got.items()} == {d: (len(sets[d]), group[d]) for d in sets}
    assert len(set(group.values())) < len(group)
    assert ngram_join.near_duplicate_groups(nothing).isEmpty()


def test_a_key_of_many_documents_can_be_split(spark):
    keyed = spark.createDataFrame([(i, 9, 1) for i in range(3, 50)] + [(3, 9, 2), (1, 9, 2), (2, 9, 4)],
                                  "doc_id long, n_shingles long, key long")
    got = ngram_join.sharing_a_key(keyed)
    assert sorted(map(tuple, got.collect())) == [(1, 1, 9), (1, 3, 9)] + [(3, i, 9) for i in range(3, 50)]
    assert "Window" not in got._jdf.queryExecution().executedPlan().toString()


def test_signature_tree_finds_all_groups():
    rng = np.random.default_rng(1)
    base = [np.unique(rng.integers(0, 1 << 63, 80).astype(np.uint64)) for _ in range(12)]
    sets = [np.unique(np.concatenate([b[rng.integers(0, 16):], rng.integers(0, 1 << 63, rng.integers(0, 9)).astype(np.uint64)]))
            for b in base for _ in range(6)]
    group = list(range(len(sets)))
    for a, b in ngram_join.SignatureTree(sets).links():
        group = [group[a] if g == group[b] else g for g in group]
    for a in range(len(sets)):
        for b in range(a):
            assert not ngram_join.linked(sets[a], sets[b]) or group[a] == group[b]


def test_repeated_strings(rows, corpus, nothing):
    length = 400
    texts = {r[0]: (r[1] or "").encode() for r in rows}
    count = Counter(t[i:i + length] for t in texts.values() for i in range(len(t) - length + 1))
    got, removed = by_id(suffix_dedup.drop_repeated_strings(corpus)), 0
    for doc_id, text in texts.items():
        covered = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if count[text[i:i + length]] > 1:
                covered[i:i + length] = b"\1" * length
        kept = bytes(b for b, c in zip(text, covered) if not c)
        assert (got[doc_id]["n_removed"], got[doc_id]["kept_sha256"]) == (sum(covered), sha(kept))
        assert got[doc_id]["n_spans"] == len(re.findall(b"\1+", bytes(covered)))
        removed += sum(covered)
    assert removed > 1000
    assert suffix_dedup.drop_repeated_strings(nothing).isEmpty()


def test_crowded_anchors_give_the_same(corpus, monkeypatch):
    want = by_id(suffix_dedup.drop_repeated_strings(corpus))
    monkeypatch.setattr(suffix_dedup, "COLLECTION", 1)  # all windows are compared one by one
    assert by_id(suffix_dedup.drop_repeated_strings(corpus)) == want


def test_languages_held_out(spark, data_root, nothing, corpus):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    got = langid.identify_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").filter("held_out and lang_pred != 'und'")
    right = got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert right > 0.95
    odd = by_id(langid.identify_languages(corpus))
    assert all(0 <= r["score"] <= 1 for r in odd.values()) and "und" in {r["lang_pred"] for r in odd.values()}
    assert langid.identify_languages(nothing).isEmpty()


def test_toxicity_held_out(spark, data_root, corpus, nothing):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    seen, unseen = labels.filter("doc_id % 5 > 0"), labels.filter("doc_id % 5 = 0")
    got = toxicity.score_toxicity(docs, seen).join(unseen.withColumnRenamed("toxic", "label"), "doc_id")
    counts = {(r["label"], r["is_toxic"]): r["count"] for r in got.groupBy("label", "is_toxic").count().collect()}
    assert counts[1, True] > 0.8 * (counts[1, True] + counts.get((1, False), 0))
    assert counts.get((0, True), 0) < 0.02 * counts[0, False]
    assert {r["is_toxic"] for r in toxicity.score_toxicity(corpus, labels.limit(0)).collect()} == {False}
    assert toxicity.score_toxicity(nothing, labels).isEmpty()
