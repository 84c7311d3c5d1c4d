"""Text operators on small rows made up for these tests, odd ones among them."""

import os
import random

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from sievekit.llm import byte_bpe, decontaminate, jobs, language, quality, secrets, shared_passages, token_store
from sievekit.llm.pieces import ChunkEncoder
from sievekit.settings import new_work_dir

# Extra columns carry names that the operators also use.
SCHEMA = "doc_id long, text string, score string, ids string, secrets string"
ODD = ["", " \n\t ", "a", "Ünïcode  ωορδς\x1c x  y", "日本語 emoji 👩‍👩‍👧 é", "it's\r\n\r\n  12,5%  ###", "x" * 3000, "one two. " * 400]


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "s", "i", "x") for i, t in enumerate(texts)], SCHEMA)


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(n))


def test_byte_level_ids_equal_tiktoken_and_decode(spark):
    path = jobs.tokenizer_file(jobs.RANKS)
    with open(path, "rb") as file:
        ranks = byte_bpe.read_ranks(file.read())
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    df = frame(spark, [None, *ODD])
    found = byte_bpe.with_ids(df, path).collect()
    assert [r.ids for r in found] == [plain.encode_ordinary(t or "") for t in [None, *ODD]]
    for row in found:
        for token, start, end in zip(row.ids, row.starts, row.ends, strict=True):
            assert ranks and row.text[start:end].encode().find(plain.decode_single_token_bytes(token)) >= 0
    decoded = byte_bpe.with_decoded(byte_bpe.with_ids(df, path), path).collect()
    assert [r.decoded for r in decoded] == [t or "" for t in [None, *ODD]]
    assert byte_bpe.with_ids(df.limit(0), path).count() == 0
    codec = byte_bpe.Codec(ranks)
    parts = codec.encode("語")[0].tolist()
    assert len(parts) == 1 or "�" in codec.decode(parts[:1])


def test_stored_tokens_come_back_in_order(spark):
    path, tokenizer = new_work_dir(spark, "tokens_test"), jobs.tokenizer_file(jobs.WORDS)
    token_store.write_tokens(frame(spark, [None, *ODD]).repartition(3), path, tokenizer, 2)
    plain, start = Tokenizer.from_file(tokenizer), 0
    for row, text in zip(token_store.read_tokens(spark, path).orderBy("doc_id").collect(), [None, *ODD], strict=True):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)


def test_several_segments_in_a_shard_are_read_without_moving_ids(spark, monkeypatch, capsys):
    monkeypatch.setattr(token_store, "SEGMENT", 40)
    path, tokenizer, rng = new_work_dir(spark, "tokens_test"), jobs.tokenizer_file(jobs.WORDS), random.Random(3)
    texts = [words(rng, rng.randint(0, 30)) for _ in range(50)]
    token_store.write_tokens(frame(spark, texts), path, tokenizer, 2)
    found = token_store.read_tokens(spark, path)
    found.explain()
    assert "BroadcastHashJoin" in (plan := capsys.readouterr().out) and "SortMergeJoin" not in plan
    plain, start = Tokenizer.from_file(tokenizer), 0
    for row, text in zip(found.orderBy("doc_id").collect(), texts, strict=True):
        ids = [*plain.encode(text, add_special_tokens=False).ids, 2]
        assert (row.start, np.frombuffer(row.ids, "<u4").tolist()) == (start, ids)
        start += len(ids)
    assert spark.read.parquet(path).groupBy("shard").count().where("count > 1").count()
    empty = new_work_dir(spark, "tokens_test")
    token_store.write_tokens(frame(spark, texts).limit(0), empty, tokenizer, 2)
    assert token_store.read_tokens(spark, empty).count() == 0


def test_any_run_of_packed_ids_is_read_directly():
    rng = np.random.default_rng(1)
    ids = rng.choice(np.array([0, 255, 256, 65_535, 65_536, 2**32 - 1], np.uint32), 5000)
    codes = token_store.Codes(token_store.pack(ids))
    for _ in range(200):
        a, b = sorted(rng.integers(0, 5001, 2).tolist())
        assert (codes.run(a, b) == ids[a:b]).all()
    assert codes[4999] == ids[4999]


def test_simple_words_take_the_same_ids_as_whole_texts():
    tokenizer = Tokenizer.from_file(jobs.tokenizer_file(jobs.WORDS))
    text = "Éa ÀB, straße... Word%%% don't X1 naïve; ÿ÷×"
    assert ChunkEncoder(tokenizer, folds=True).encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_languages_of_unseen_documents(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    found = jobs.document_languages(spark, os.path.join(data_root, "sf0.01"))
    joined = found.where("held_out").join(docs.select("doc_id", "lang"), "doc_id").dropna().collect()
    assert sum(r.lang == r.lang_pred for r in joined) > 0.97 * len(joined) > 200
    model = language.train(docs)
    odd = language.with_language(frame(spark, [None, "", "12 ² %", "der die und"]), model).collect()
    assert [(r.lang_pred, r.score) for r in odd[:3]] == [("und", 0.0)] * 3 and odd[3].lang_pred == "de"
    kept = language.recognized(frame(spark, [None, "12", "der die und"]), model).collect()
    assert [(r.doc_id, r.score) for r in kept] == [(2, "s")]
    assert language.train(docs.limit(0)).predict("text") == ("und", 0.0)


def test_quality_of_unseen_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = jobs.document_quality(spark, folder).where("held_out").join(labels, "doc_id").collect()
    good, bad = ([r.score for r in rows if r.quality == x] for x in (1, 0))
    assert np.mean(np.array(good)[:, None] > np.array(bad)) > 0.98
    scores = quality.with_quality(frame(spark, [None, ""]), quality.ByteConvNet.new(5, 12)).collect()
    assert scores[0].score == scores[1].score and 0 <= scores[0].score <= 1


def test_benchmark_passages_are_found_reordered_and_only_then(spark):
    rng = random.Random(4)
    items = [words(rng, n) for n in (40, 30, 3)]
    part = items[0].split()
    reordered = " ".join(part[20:] + ["between"] + part[:20])
    half = " ".join(part[:20])
    docs = [f"{words(rng, 50)} {items[1].upper()}. {words(rng, 9)}", f"{words(rng, 20)} {reordered}", half, None, "", items[2]]
    benchmark = spark.createDataFrame([(i, t) for i, t in enumerate([*items, None, "", "!"])], "item_id long, text string")
    for size in (2_000_000, 30):
        found = decontaminate.with_leaks(frame(spark, docs), benchmark, block_words=size).collect()
        assert [[x.item_id for x in r.leaks] for r in found] == [[1], [0], [], [], [], [2]]
    assert [r.doc_id for r in decontaminate.without_leaks(frame(spark, docs), benchmark).collect()] == [2, 3, 4]
    assert decontaminate.without_leaks(frame(spark, docs), benchmark.limit(0)).count() == 6


def test_secrets_by_rule_and_learned(spark):
    # All credentials here are made up.
    rng = random.Random(8)
    keys = ["".join(rng.choices("0123456789abcdef", k=40)) for _ in range(300)]
    docs = [f'{words(rng, 8)} token = "{key}" {words(rng, 5)} {"".join(rng.choices("aeioulnrst", k=22))} end' for key in keys]
    model = secrets.train(secrets.findings(frame(spark, docs)))
    bare = f"see {''.join(rng.choices('0123456789abcdef', k=30))} there"
    odd = [None, "", "PASSWORD: abc Secret='longer-than-8'", "AKIA" + "B" * 12 + " é " + "f" * 32, bare, "unremarkablylongwordindeed"]
    found = [[(s.kind, s.start, s.end) for s in r.secrets] for r in secrets.with_secrets(frame(spark, odd), model).collect()]
    assert found == [[], [], [("assign", 14, 35)], [("access", 0, 16), ("hex", 19, 51)], [("learned", 4, 34)], []]
    clean = [r.text for r in secrets.redacted(frame(spark, odd), model).collect()]
    assert clean[3:5] == ["[secret] é [secret]", "see [secret] there"] and clean[0] is None


def test_keys_that_no_rule_matches_are_found(spark):
    # All credentials here are made up.
    rng = random.Random(13)
    docs = [f'{words(rng, 30)} {words(rng, 5).replace(" ", "-")} {words(rng, 30)}' for _ in range(300)]
    nothing = secrets.findings(frame(spark, [None]))
    # Keys of an alphabet that was not learned from are harder to tell.
    for unseen, least in ((None, 0.9), ("base32", 0.7), ("lower case", 0.7), ("base64", 0.7)):
        others = [name for name in secrets.ALPHABETS if name != unseen]
        for labelled in (secrets.findings(frame(spark, docs)), nothing):
            model = secrets.train(labelled, alphabets=others)
            for name in [unseen] if unseen else others:
                keys = ["".join(rng.choices(secrets.ALPHABETS[name], k=rng.randint(24, 31))) for _ in range(300)]
                found = [model.find(f"{words(rng, 6)} {key} {words(rng, 3)}") for key in keys]
                wrong = [x for text in docs for x in model.find(text)]
                recall, precision = np.mean([len(x) > 0 for x in found]), 300 / (300 + len(wrong))
                print("FORMAT", name, unseen is None, round(recall, 3), round(precision, 3))
                assert recall > least and precision > 0.95


def test_secrets_late_in_a_long_run_are_learned_too(spark):
    # All credentials here are made up.
    rng = random.Random(12)
    keys = ["".join(rng.choices("0123456789abcdef", k=40)) for _ in range(300)]
    docs = [f'{words(rng, 8)} token = "{key}" {words(rng, 20).replace(" ", "/")} end' for key in keys]
    model = secrets.train(secrets.findings(frame(spark, docs)))
    path, key = words(rng, 20).replace(" ", "/"), "".join(rng.choices("0123456789abcdef", k=30))
    assert [(s["kind"], s["start"], s["end"]) for s in model.find(f"{path}/{key} {path}")] == [("learned", 0, len(path) + 31)]
    assert model.find(f"{path}/{path} end") == []


def test_rare_secrets_are_all_learned_from(spark):
    # All credentials here are made up.
    text = "if(id % 5000 = 7, concat('token = ', sha1(string(id))), concat('unremarkablylongword', id % 40)) text"
    found = secrets.findings(spark.range(60_000).selectExpr(text))
    assert {r.secret: r["count"] for r in found.groupBy("secret").count().collect()} == {0: 40, 1: 12}
    rows = [(f"{i:04d}".ljust(80).encode(), int(i % 5 == 1 and i < 60)) for i in range(200)]
    assert secrets.train(spark.createDataFrame(rows, "window binary, secret int")).network


def test_shared_passages_are_found_wherever_they_stand(spark):
    rng = random.Random(6)
    passage, line = words(rng, 60), words(rng, 8)
    docs = [f"{words(rng, n)} {passage} {words(rng, 30)}" for n in (5, 40, 90)]
    docs += [f"{words(rng, 60)} {line} {words(rng, 60)}" for _ in range(3)] + [None, "", "é" * 5000, "short"]
    found = shared_passages.shared_passages(frame(spark, docs)).collect()
    assert sorted(r.doc_id for r in found) == [0, 1, 2] and [r.doc_id for r in found if r.is_first] == [0]
    assert all(docs[r.doc_id][r.start : r.end] in passage for r in found)
    text = "".join(rng.choices("abc é", k=3000)).encode()
    ends = shared_passages.chunk_ends(text).tolist()
    assert b"".join(text[a:b] for a, b in zip([0, *ends], ends)) == text
    assert set(np.array(ends[4:]) + 7) <= set(shared_passages.chunk_ends(b"changed" + text).tolist())


def without_repeats(docs, found):
    """The texts after every occurrence that is not the first was taken out."""
    left = dict(enumerate(docs))
    for r in sorted(found, key=lambda r: -r.start):
        if not r.is_first:
            left[r.doc_id] = left[r.doc_id][: r.start] + left[r.doc_id][r.end :]
    return left


def test_copies_that_quote_an_earlier_document_keep_their_own_text_once(spark):
    rng = random.Random(9)
    notice, before, after = words(rng, 80), words(rng, 80), words(rng, 80)
    docs = [f"{words(rng, 40)} {notice} {words(rng, 40)}", *[f"{before} {notice} {after}"] * 2]
    found = shared_passages.shared_passages(frame(spark, docs)).collect()
    left = without_repeats(docs, found)
    assert left[0] == docs[0] and before[:-80] in left[1] and after[80:] in left[1] and notice[80:-80] not in left[1]
    assert left[2] == ""
    assert {(r.doc_id, r.first_doc_id) for r in found} == {(0, 0), (1, 0), (1, 1), (2, 0), (2, 1)}


def test_passages_repeated_within_a_document_are_kept_once(spark):
    rng = random.Random(10)
    shared, alone = words(rng, 80), words(rng, 80)
    docs = [" ".join([words(rng, 30), shared, words(rng, 30), shared, words(rng, 30)]), f"{words(rng, 30)} {shared}"]
    docs.append(" ".join([alone, words(rng, 30), alone, words(rng, 30), alone]))
    found = shared_passages.shared_passages(frame(spark, docs)).collect()
    left = without_repeats(docs, found)
    assert [[text.count(x[80:-80]) for text in left.values()] for x in (shared, alone)] == [[1, 0, 0], [0, 0, 1]]
    assert left[0].index(shared[80:-80]) == docs[0].index(shared[80:-80])
