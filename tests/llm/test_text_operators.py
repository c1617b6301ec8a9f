"""Text operators against plain versions, over small rows with odd ones among them. All texts are made up."""

import os
import random
import zlib
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from trendhouse.llm import (chat_format, exact_dedup, license_scan, ngram_join, packing, piece_encoding, sharding,
                            spot_signatures, tables, token_files, toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, digest string, row string, severity string"


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, nulls, empty and long texts, a repeated row, and columns named like working columns."""
    rng = random.Random(5)
    words = [f"w{k}" for k in range(400)]
    base = [rng.choice(words) for _ in range(120)]
    texts = [" ".join(base)] * 6 + [None, None, "", " ", "one", "one", "a  b\tc", "x" * 5000, " ".join(rng.choices(words, k=20000))]
    for k in range(12):
        near = list(base)
        for _ in range(k % 4):
            near[rng.randrange(len(near))] = "new"
        texts.append(" ".join(near))
    texts += [" ".join(rng.choices(words, k=rng.randint(1, 80))) for _ in range(40)]
    rows = [(k, text, None if k % 7 == 0 else "en", f"s{k % 3}", "d", "r", None) for k, text in enumerate(texts)]
    rows += [rows[0], (None, "no id", None, None, None, None, None)]
    return tables.stored(spark.createDataFrame(rows, SCHEMA), "test-documents")


def by_id(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=str)


def test_exact_duplicates(docs):
    rows = docs.collect()
    found = exact_dedup.mark_duplicates(docs, frequent=2).collect()
    groups = {}
    for r in rows:
        groups.setdefault(r.text or "", []).append(r.doc_id)
    assert len(found) == len(rows)
    for digest, ids in ((sha256(t.encode()).hexdigest(), ids) for t, ids in groups.items()):
        own = [r for r in found if r.text_sha256 == digest]
        best = max((i for i in ids if i is not None), default=None)
        assert {r.keep_id for r in own} == {best} and {r.group_size for r in own} == {len(ids)}
        assert [r.doc_id for r in own if r.kept] == [best]
    kept = exact_dedup.drop_duplicates(docs, frequent=2)
    assert kept.columns == docs.columns
    assert by_id(kept, "doc_id") == sorted(((r.doc_id,) for r in found if r.kept), key=str)
    assert exact_dedup.mark_duplicates(docs.limit(0)).count() == 0


def test_ngram_links(docs):
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "text").collect()

    def grams(text):
        words = (text or "").lower().split()
        return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

    sets = {r["row"]: grams(r.text) for r in rows}
    links = {a: [b for b in sets if a != b and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])] for a in sets}
    found = {r["row"]: r for r in ngram_join.similar_documents(docs).collect()}
    assert {k: r.n_links for k, r in found.items()} == {k: len(v) for k, v in links.items()}
    for k, others in links.items():
        assert all(found[k].class_row == found[other].class_row for other in others)
        assert others or found[k].class_row == k
    kept = ngram_join.drop_similar(docs)
    assert kept.columns == docs.columns and kept.count() == len({r.class_row for r in found.values()})
    assert ngram_join.similar_documents(docs.limit(0)).count() == 0


def test_a_shared_header_does_not_make_all_pairs_be_compared(spark, monkeypatch):
    rng = random.Random(6)
    header = [f"h{k}" for k in range(60)]
    texts = [header + [f"w{rng.randrange(10**6)}" for _ in range(40)] for _ in range(200)]
    texts += [[*text[:70], "new", *text[71:]] for text in texts[:30]] + texts[:5]
    docs = spark.createDataFrame([(k, " ".join(text)) for k, text in enumerate(texts)], "doc_id long, text string")
    grams = [{tuple(text[k:k + 5]) for k in range(96)} for text in texts]
    links = [sum(len(a & b) >= 0.8 * len(a | b) for b in grams) - 1 for a in grams]
    groups = []

    def spied(*tables_):
        groups.append(tables.stored(compared_groups(*tables_), "test-groups"))
        return groups[-1]

    compared_groups = ngram_join.compared_groups
    monkeypatch.setattr(ngram_join, "compared_groups", spied)
    monkeypatch.setattr(ngram_join, "BLOCK", 16)
    found = ngram_join.similar_documents(docs)
    assert by_id(found, "doc_id", "n_links") == sorted(enumerate(links), key=str)
    sizes = groups[0].select("row", F.inline("tiles")).groupBy("group", "band").count().collect()
    assert groups[0].where("by_band").count() > 200 and sum(r["count"] ** 2 for r in sizes) < 0.8 * 225 ** 2


def test_near_copies_are_found_if_each_read_orders_rows_anew(spark):
    rng = random.Random(4)
    rows = []
    for k in range(40):
        words = [f"w{rng.randrange(10**6)}" for _ in range(100)]
        rows += [(k, " ".join(words)), (k, " ".join([*words[:50], "new", *words[51:]]))]

    def shuffled(batches):
        for batch in batches:
            yield batch.sample(frac=1, random_state=int.from_bytes(os.urandom(4), "little"))

    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1).mapInPandas(shuffled, "doc_id long, text string")
    assert [r.n_links for r in ngram_join.similar_documents(docs).collect()] == [1] * 80
    assert by_id(ngram_join.drop_similar(docs), "doc_id") == sorted(((k,) for k in range(40)), key=str)


def test_shared_counts_equal_set_intersections():
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.integers(0, 300, n).astype(np.uint64)) for n in (0, 1, 50, 200, 300)]
    assert ngram_join.shared_counts(sets, sets[::-1]).tolist() == [[len(np.intersect1d(a, b)) for b in sets[::-1]] for a in sets]


def test_conversations_come_back(spark):
    said = "</s>[INST] <|end|> <\\|x|> || <<|\\|>\n"
    rows = [(1, 0, "user", said), (1, 1, "assistant", said), (1, 2, "user", None), (1, 3, "assistant", ""), (2, 0, None, "a<"),
            (2, 0, None, "a<"), (3, 1, "assistant", "b|"), (3, 0, "sys|>tem", "c"), (None, None, "assistant", "d")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = {r.conv_id: r for r in chat_format.summarize_examples(chat_format.format_conversations(turns)).collect()}
    for conv_id in (1, 2, 3, None):
        own = sorted((r for r in rows if r[0] == conv_id), key=lambda r: (r[1] or 0, r[2] or "", r[3] or ""))
        reply = "".join(r[3] or "" for r in own if r[2] == "assistant")
        assert found[conv_id].n_turns == len(own)
        assert found[conv_id].turns_sha256 == sha256("".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in own).encode()).hexdigest()
        assert (found[conv_id].loss_chars, found[conv_id].loss_sha256) == (len(reply), sha256(reply.encode()).hexdigest())


def test_shards(docs):
    found = sharding.assign_shards(docs, 4).collect()
    assert len(found) == docs.count()
    for shard in range(4):
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert sum(r.size for r in found) == sum(len((r.text or "").encode()) + 16 for r in docs.collect())
    assert sharding.assign_shards(docs.limit(0), 4).count() == 0


def test_shards_are_of_nearly_equal_size(spark):
    many = spark.range(5000).select(F.col("id").alias("doc_id"), F.repeat(F.col("id").cast("string"), F.lit(20)).alias("text"),
                                    F.lit("one").alias("source"), F.lit("en").alias("lang"))
    sizes = [r[1] for r in sharding.assign_shards(tables.stored(many, "test-many"), 7).groupBy("shard").agg(F.sum("size")).collect()]
    assert len(sizes) == 7 and max(sizes) < 1.02 * min(sizes)


def test_equal_texts_share_a_shard_unless_they_outweigh_one(spark):
    rng = random.Random(8)
    texts = [f"{k}" * 30 for k in range(3000)]
    for k, times in enumerate([900, 60, 60, 40, 40, 30, *[3] * 200]):
        texts += [f"copied {k} " + "y" * rng.randint(50, 200)] * times
    rows = [(k, text, f"s{rng.randrange(4)}", "en") for k, text in enumerate(texts)] + [(None, texts[-1], None, None)]
    docs = tables.stored(spark.createDataFrame(rows, "doc_id long, text string, source string, lang string"), "test-copies")
    shards, sizes, weights = {}, {}, {}
    for r in sharding.assign_shards(docs, 10).collect():
        shards.setdefault(r.text_crc32, set()).add(r.shard)
        weights[r.text_crc32] = weights.get(r.text_crc32, 0) + r.size
        sizes[r.shard] = sizes.get(r.shard, 0) + r.size
    parted = [text for text, own in shards.items() if len(own) > 1]
    assert parted == [text for text, weight in weights.items() if weight > sum(sizes.values()) / 10] and len(parted) == 1
    assert len(sizes) == 10 and max(sizes.values()) < 1.05 * min(sizes.values())


def test_token_files(docs, spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER)
    manifest = tables.stored(token_files.write_tokens(docs, token_files.new_run_dir(spark, "test-tokens"), piece_encoding.read_file(path)), "test-manifest")
    library, at, expected = Tokenizer.from_file(path), 0, []
    for r in sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text or "")):
        ids = library.encode(r.text or "", add_special_tokens=False).ids + [0]
        expected.append((r.doc_id, at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        at += len(ids)
    assert by_id(token_files.read_tokens(manifest), "doc_id", "start", "n_tokens", "ids_crc32") == sorted(expected, key=str)
    file = token_files.TokenFile(manifest.first().path)
    whole = file.tokens()
    assert [file.token(k) for k in range(0, len(whole), 97)] == whole[::97].tolist()
    assert token_files.read_tokens(token_files.write_tokens(docs.limit(0), token_files.new_run_dir(spark, "test-tokens"),
                                                            piece_encoding.read_file(path))).count() == 0


def test_words_across_lines_are_encoded_together(monkeypatch):
    """Made-up texts with all kinds of white space get the library's ids, and one call encodes many words that span lines."""
    import tokenizers

    class Counted:
        def __init__(self, library):
            self.library = library

        def __getattr__(self, name):
            return getattr(self.library, name)

        @classmethod
        def from_buffer(cls, data):
            return cls(library.from_buffer(data))

        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return self.library.encode_batch_fast(texts, **options)

    given, rng = [], random.Random(7)
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER)
    tokenizer, library = piece_encoding.read_file(path), tokenizers.Tokenizer.from_file(path)
    monkeypatch.setattr(tokenizers, "Tokenizer", Counted)
    token_files._word_ids.cache_clear()
    signs = [*"  aé.\n\t'3\x85\u00a0\u2003\u2026\u3000か", "<|endoftext|>"]
    odd = [None, "", *("".join(rng.choices(signs, k=rng.randrange(40))) for _ in range(2000)), ""]
    lines = ["start" + "".join(f" end{k}.\nNext{k}" for k in range(400))]
    for texts in (lines, odd, odd[5:]):
        ids, lengths = token_files.token_ids(pa.array([None, *texts])[1:], tokenizer)
        expected = [library.encode(text or "", add_special_tokens=False).ids for text in texts]
        assert lengths.tolist() == list(map(len, expected)) and ids.tolist() == sum(expected, [])
        assert texts is not lines or len(given) < 5
    token_files._word_ids.cache_clear()


def test_token_files_are_read_by_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_TOKENS", 50)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER)
    docs = spark.range(60).select(F.col("id").alias("doc_id"), F.lit("some words " * 20).alias("text"))
    manifest = tables.stored(token_files.write_tokens(docs, token_files.new_run_dir(spark, "test-tokens"), piece_encoding.read_file(path)), "test-manifest")
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    read = token_files.read_tokens(manifest)
    assert manifest.count() > 3 and read.select(F.spark_partition_id()).distinct().count() > 1 and read.count() == 60


def test_pieces_equal_the_library():
    import sentencepiece

    model = piece_encoding.read_file(os.path.join(os.environ["TOKENIZER_DIR"], piece_encoding.MODEL))
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rng = random.Random(3)
    texts = ["", " ", "a  b ", "<s>", "\x00", "x" * 3000] + ["".join(rng.choices("ab te▁\n é<>-日🙂", k=rng.randint(1, 40))) for _ in range(1500)]
    ids = piece_encoding.encode_texts(pa.array([None, *texts]), model)
    assert ids.to_pylist() == [[], *library.encode(texts)]
    assert piece_encoding.decode_ids(ids, model).to_pylist() == ["", *(library.decode(x) for x in library.encode(texts))]


def test_parts_that_no_piece_spans_are_encoded_once(monkeypatch):
    import sentencepiece

    model = piece_encoding.read_file(os.path.join(os.environ["TOKENIZER_DIR"], piece_encoding.MODEL))
    given, encode = [], piece_encoding.PieceEncoder.encode
    monkeypatch.setattr(piece_encoding.PieceEncoder, "encode", lambda self, word: given.append(word) or encode(self, word))
    piece_encoding._encoder.cache_clear()
    texts = [f"hello{a}{b} hello{b}{a}hello" for a in "§¶日🙂" for b in "§¶日🙂é"]
    assert piece_encoding.encode_texts(pa.array(texts), model).to_pylist() == sentencepiece.SentencePieceProcessor(model_proto=model).encode(texts)
    assert len(given) == len(set(given)) < 20
    piece_encoding._encoder.cache_clear()


def test_packing(docs):
    found = packing.pack(docs, packing.byte_tokens("text"), permitted=(256, 1024)).collect()
    assert sum(r.n_tokens for r in found) == sum(len((r.text or "").encode()) + 1 for r in docs.collect())
    bins = {}
    for r in found:
        bins.setdefault((r.sequence_id, r.sequence_length), []).append((r.offset, r.n_tokens))
    assert len({number for number, _ in bins}) == len(bins)
    for (_, length), pieces in bins.items():
        ends = [0, *(a + n for a, n in sorted(pieces))]
        assert [a for a, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= length and (length == 256 or ends[-1] > 256)


def test_licenses(spark):
    rows = [(1, "Under the MIT License, under the mit license!"), (2, "apache-license version:2 CC BY NC"), (3, None), (4, "mit mit"),
            (5, "the GNU General Public License é"), (6, "under the mit licenseé")]
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"))
    assert by_id(found, "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels") == [
        (1, 8, 2, 0, 4, "mit", "mit"), (2, 7, 2, 0, 4, "apache-2,cc-by-nc", "apache-2,cc-by-nc"), (3, 0, 0, None, None, "", ""),
        (4, 2, 0, None, None, "", ""), (5, 6, 0, None, None, "", "gpl"), (6, 4, 0, None, None, "", "")]


def test_altered_licence_notices(spark):
    """Each notice, with any one word outside its key phrase altered, left out or put in, still gets its label; made-up texts around it."""
    rng, rows, expected = random.Random(8), [], {}
    for template in license_scan.TEMPLATES:
        words, key = template.words.split(), template.key.split()
        at = next(k for k in range(len(words)) if words[k:k + len(key)] == key)
        for k in range(len(words)):
            if at <= k < at + len(key):
                continue
            for new in (["other"], [], [words[k], "other"]):
                text = [f"w{rng.randrange(50)}" for _ in range(rng.randrange(40))] + words[:k] + new + words[k + 1:] + ["end"]
                expected[len(rows)] = template.label
                rows.append((len(rows), " ".join(text), "x"))
    clean = len(rows)
    rows += [(clean + k, " ".join(rng.choices(license_scan.TEMPLATES[k % 9].words.split(), k=200)), None) for k in range(20)]
    rows += [(None, None, None), (None, "", None), rows[0], (-1, "software " * 50000, None)]
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string, starts_0 string"))
    result = found.collect()
    assert len(result) == len(rows) and found.columns[:2] == ["doc_id", "starts_0"]
    labels = {r.doc_id: r.labels.split(",") for r in result}
    assert [k for k, label in expected.items() if label not in labels[k]] == []
    assert all(0 <= r.score <= 1 for r in result) and labels[-1] == [""]
    assert all(labels[clean + k] == [""] for k in range(20))  # a notice's words in any order are no notice
    assert license_scan.scan_licenses(spark.createDataFrame([], "text string")).count() == 0


def test_severity_finds_held_out_texts(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = tables.documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet")
    model = toxicity.fit_on_labels(docs, labels.where("doc_id % 2 = 0"))
    held = docs.join(labels.where("doc_id % 2 = 1"), "doc_id").select("toxic", toxicity.severity(model, "text").alias("severity")).collect()
    right = [(r.severity >= toxicity.TOXIC_FROM) == (r.toxic == 1) for r in held]
    assert len(held) > 500 and np.mean(right) > 0.98
    assert toxicity.drop_toxic(docs.limit(0), labels).count() == 0


def test_severity_has_grades_however_many_texts_are_toxic():
    rng = random.Random(2)
    for share in (0.1, 0.5, 0.9):  # made-up words stand for toxic ones
        toxic = np.array([rng.random() < share for _ in range(3000)])
        texts = [" ".join(rng.choices([f"plain{chr(97 + k)}" for k in range(20)], k=20) + rng.sample(["grim", "vile", "foul"], rng.randint(1, 3) * bad))
                 for bad in toxic.tolist()]
        model = toxicity.fit_severity(pa.array(texts), toxic)
        assert len(model.thresholds) > 1 and model.thresholds == sorted(model.thresholds)


def test_nothing_is_dropped_if_labels_tell_nothing(docs, spark):
    tiny = [(k, k % 2) for k in range(20)]
    for rows in ([], [(10**9, 1), (10**9 + 1, 0)], tiny):
        labels = spark.createDataFrame(rows, "doc_id long, toxic int")
        assert toxicity.drop_toxic(docs, labels).count() == docs.count()


def test_word_features_are_the_same_in_both_forms():
    words = ["", "a", "abc", "abcd", "abcdefg", "éèêëē"]
    owner, feature, names = toxicity.feature_table(pa.array(words))
    assert [[names[f].as_py() for f in feature[owner == k].tolist()] for k in range(1, len(words))] == [toxicity.word_features(w) for w in words[1:]]


def test_spot_signatures(spark):
    rows = [(1, "the red fox ran, and the old dog slept"), (2, "The RED fox ran and the old dog slept!"), (3, None), (4, "nothing alike here")]
    found = spot_signatures.add_signatures(spark.createDataFrame(rows, "doc_id long, text string"))
    prints = dict(by_id(found.select("doc_id", spot_signatures.fingerprint("signatures").alias("f")), "doc_id", "f"))
    assert prints[1] == prints[2] != prints[4] and prints[3] == ""
    pairs = found.alias("a").join(found.select(F.col("doc_id").alias("other"), F.col("signatures").alias("others")), F.col("other") >= F.col("doc_id"))
    near = {(r.doc_id, r.other): r.s for r in pairs.select("doc_id", "other", spot_signatures.similarity("signatures", "others").alias("s")).collect()}
    assert near[1, 2] == 1 and near[1, 4] == 0 and near[3, 3] == 1 and near[3, 4] == 0


def test_every_content_word_is_in_the_fingerprint(spark):
    words = [f"item{k}" for k in range(20)]
    texts = [" ".join(words), "the start and " + " ".join(words)]
    texts += [text.replace(word, "other") for text in texts for word in ("item4 ", "item11 ", "item19")]
    rows = spark.createDataFrame([(text,) for text in texts], "text string")
    found = [r.signatures for r in spot_signatures.add_signatures(rows).collect()]
    assert len({tuple(x) for x in found}) == len(texts)
    assert [len(x) for x in found[:2]] == [7, 8]
