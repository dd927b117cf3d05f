"""Operators on single texts, against brute force and round trips on small invented rows."""

import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidewater.llm import bpe, decontamination, language, secrets, sharding, toxicity

LONG = "lorem ipsum dolor sit amet " * 20_000
ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "One two"), (5, LONG), (6, "é中😀\x00 tail"), (7, "One two"), (None, "no key")]


@pytest.fixture(scope="module")
def odd(spark):
    # an extra column with the name of a column that operators add or use inside
    return spark.createDataFrame([(k, t, "x", k) for k, t in ODD], "doc_id long, text string, hits string, start long")


@pytest.fixture(scope="module")
def tokenizers_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


def test_bpe_equals_reference_library(spark, odd, tokenizers_dir):
    from tokenizers import Tokenizer

    path = f"{tokenizers_dir}/byte_bpe_50k.json"
    vocabulary, exact = bpe.load_vocabulary(spark, path), Tokenizer.from_file(path)
    more = spark.createDataFrame([(10, "it's  a\n\n b <|endoftext|>!"), (11, "a" * 3000), (12, "½ Ⅷ 12\x85x​")], "doc_id long, text string")
    docs = odd.select("doc_id", "text").union(more)
    rows = bpe.decode_texts(bpe.encode_texts(docs, vocabulary), vocabulary).collect()
    assert len(rows) == len(ODD) + 3
    for r in rows:
        want = exact.encode(r.text or "", add_special_tokens=False).ids
        assert b"".join(i.to_bytes(4, "little") for i in want) == bytes(r.token_ids)
        assert r.decoded == (r.text or "")
    assert bpe.encode_texts(docs.limit(0), vocabulary).collect() == []


def test_secrets_by_form_and_by_tokens(spark, odd, tokenizers_dir):
    ranks = secrets.load_ranks(spark, f"{tokenizers_dir}/byte_bpe_50k.tiktoken")
    # credentials made up for this test
    texts = {
        1: 'API_KEY = "abc123" and token=short',
        2: "é AKIA" + "ABCDEFGH12345678 x",
        3: "0123456789abcdef0123456789",
        4: "see x9QzT4vLk2Wp8RjY7mBn3Hs6 there",
        5: "id 123e4567-e89b-12d3-a456-426614174000 ok",
        6: "internationalization_of_words_2024_edition",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = secrets.scan_secrets(docs, ranks)
    spans = {r.doc_id: [tuple(s) for s in r.secrets] for r in found.collect()}
    assert spans == {
        1: [("assign", 0, 17)], 2: [("access", 2, 22)], 3: [("hex", 0, 26)], 4: [("random", 4, 28)], 5: [], 6: [],
    }
    clean = {r.doc_id: r.text for r in secrets.redact_secrets(found).collect()}
    assert clean[1] == '[secret]" and token=short' and clean[2] == "é [secret] x" and clean[4] == "see [secret] there" and clean[6] == texts[6]
    assert all(r.secrets == [] for r in secrets.scan_secrets(odd, ranks).collect())


def test_random_strings_with_a_late_digit_or_none(spark, tokenizers_dir):
    ranks = secrets.load_ranks(spark, f"{tokenizers_dir}/byte_bpe_50k.tiktoken")
    # random strings made up for this test, each the only one of its text
    texts = ["kQzXvWbTjRpLm4HsGdYc", "is kQzXvWbTjRpLmHsGdYcNf", "Rindfleischetikettierung", "=" * 40]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = {r.doc_id: [tuple(s) for s in r.secrets] for r in secrets.scan_secrets(docs, ranks).collect()}
    assert spans == {0: [("random", 0, 20)], 1: [("random", 3, 24)], 2: [], 3: []}


def test_contamination_against_brute_force(spark, odd):
    words = [f"w{i}" for i in range(30)]
    items = spark.createDataFrame([(1, " ".join(words)), (2, "short item"), (3, None), (4, "!!")], "item_id long, text string")
    docs = odd.select("doc_id", "text").union(
        spark.createDataFrame([(20, "x, " + "; ".join(words[5:20]).upper() + " y" * 50), (21, " ".join(words[:12])), (22, "a SHORT-item")], "doc_id long, text string")
    )
    found = {r.doc_id: r for r in decontamination.find_contamination(docs, items, limit=10).collect()}
    assert (found[20].n_words, found[20].n_hit, found[20]["items"]) == (66, 15, ["1"])
    assert found[20].text.encode()[found[20].hits[0].start : found[20].hits[0].end] == "; ".join(words[5:20]).upper().encode()
    assert found[21].n_hit == 0 and (found[22].n_hit, found[22]["items"]) == (2, ["2"])
    assert all(found[k].n_hit == 0 for k, _ in ODD)
    kept = decontamination.drop_contaminated(docs, items)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {*dict(ODD), 21}
    assert decontamination.find_contamination(docs, items.limit(0)).where("n_hit > 0").count() == 0


def test_benchmark_stays_out_of_the_driver(spark, monkeypatch):
    items = spark.range(3000).selectExpr("id AS item_id", "concat_ws(' ', transform(sequence(1, 20), i -> concat('w', id, 'x', i))) AS text")
    docs = items.where("item_id % 100 = 0").selectExpr("item_id AS doc_id", "concat('so ', text) AS text")
    monkeypatch.setattr(type(items), "toLocalIterator", None)
    for limit in (64, decontamination.FILTER_BYTES):
        found = decontamination.find_contamination(docs, items, limit=limit).collect()
        assert len(found) == 30 and all((r.n_words, r.n_hit, r["items"]) == (21, 20, [str(r.doc_id)]) for r in found)


def test_language_of_held_out_texts(spark, odd):
    parts = {"aa": "the cat sat on the mat and then ate ", "bb": "le chat est assis sur la chaise où il "}
    rows = [(i, (text * 3)[i % 9 :], lang) for i, (lang, text) in enumerate([*parts.items()] * 10)]
    samples = language.sample_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    tests = spark.createDataFrame([(1, "and then the mat"), (2, "sur la chaise"), (3, "12 34 !")], "doc_id long, text string")
    told = {r.doc_id: r for r in language.identify_languages(tests, samples).collect()}
    assert [told[k].lang_pred for k in (1, 2, 3)] == ["aa", "bb", "und"] and told[3].lang_score == 0
    told = {r.doc_id: r.lang_pred for r in language.identify_languages(odd, samples).collect()}
    assert told[1] == told[2] == told[3] == "und" and told[4] in parts
    assert {r.lang_pred for r in language.identify_languages(odd, ()).collect()} == {"und"}


def test_language_made_of_copies_is_sampled_whole(spark):
    others = [f"le chat numéro {i} est assis" for i in range(40)]
    rows = [("the cat sat on the mat", "aa")] * 50 + [("une copie", "bb")] * 20_000 + [(t, "bb") for t in others]
    samples = dict(language.sample_languages(spark.createDataFrame(rows, "text string, lang string")))
    assert samples["aa"] == "the cat sat on the mat" and all(t in samples["bb"] for t in [*others, "une copie"])


def test_suffix_automaton_accepts_exactly_the_substrings():
    text = [1, 2, 1, 1, 2, 3, 1, 2]
    step, found = language.suffix_automaton(text), set()
    stack = [(0, ())]
    while stack:
        state, path = stack.pop()
        found.add(path)
        stack += [(t, (*path, c)) for c, t in step[state].items()]
    assert found == {tuple(text[i:j]) for i in range(len(text) + 1) for j in range(i, len(text) + 1)}


def test_toxicity_learns_words_and_stems(spark, odd):
    # insults and clean sentences made up for this test
    toxic = [f"some{i} words then zorgel{'abcdefgh'[i % 8]}x follow{i}" for i in range(40)] + [f"what{i} blargh it is{i}" for i in range(40)]
    clean = [f"some{i} words then nothing follow{i} what it is" for i in range(200)]
    docs = spark.createDataFrame(list(enumerate(toxic + clean)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 80)) for i in range(280)] + [(None, 1), (5000, None)], "doc_id long, toxic int")
    grammar = toxicity.train_grammar(docs, labels)
    assert "blargh" in grammar.words and any("zorgel".startswith(s) for s in grammar.stems)
    tests = spark.createDataFrame([(1, "You ZORGELq!"), (2, "a fine day"), (3, LONG + "blargh")], "doc_id long, text string")
    scores = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(tests, grammar).collect()}
    assert scores[1] > 0.5 > scores[2] and scores[3] > 0.5
    assert all(0 <= r.toxicity < 0.5 for r in toxicity.score_toxicity(odd, grammar).collect())
    assert toxicity.train_grammar(docs, labels.limit(0)) == toxicity.Grammar()


@pytest.mark.parametrize("n", [0, 5, 1003])
def test_shards_are_even_and_gapless(spark, n):
    docs = spark.range(n).select(F.col("id").alias("doc_id"))
    rows = sharding.assign_shards(docs, "doc_id", 16).collect()
    assert len(rows) == n
    counts = Counter(r.shard for r in rows)
    assert not n or max(counts.values()) - min([*counts.values(), n if len(counts) == 16 else 0]) <= 1
    for shard, size in counts.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(size))


def test_one_more_shard_moves_few_rows(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"))
    a, b = ({r.doc_id: r.shard for r in sharding.assign_shards(docs, "doc_id", n).collect()} for n in (16, 17))
    assert sum(a[k] != b[k] for k in a) < 0.4 * len(a)


def test_words_split_only_at_ascii_space():
    import pyarrow as pa

    from tidewater.llm.words import SPACED, find_words

    texts = ["a b c", "", "x\x1cy\x0bz", " lead"]
    counts = find_words(pa.array(texts), SPACED[0]).counts.tolist()
    assert counts == [len(re.findall(r"[^\x20\x09-\x0D]+", t)) for t in texts]


def test_negation_and_report_soften_insults_and_threats():
    # made-up sentences
    score = toxicity.Matcher(toxicity.Grammar()).score
    assert min(score("I'm not joking you moron"), score("I will kill you"), score("kill, you"), score("I'll kill\tyou")) > 0.5
    assert max(score("You are not an idiot"), score("I will not kill you"), score("They said he would kill them")) < 0.5


def test_toxicity_prefilter_keeps_every_match(spark):
    # made-up sentences
    texts = ["I will kill\tyou", "kill, you", "KILL\u00a0YOU", "a skilled kiln"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    matcher = toxicity.Matcher(toxicity.Grammar())
    assert [r.toxicity for r in toxicity.score_toxicity(docs, matcher.grammar).collect()] == [matcher.score(t) for t in texts]


def test_samples_come_from_all_parts_of_a_text(spark):
    from tidewater.llm.batches import pieces

    text = "".join(chr(0x4E00 + k) for k in range(10_000))
    df = spark.createDataFrame([(text,), ("short",), (None,)], "text string")
    long, short, none = [r[0] for r in df.select(pieces(F.col("text"), 400, 4)).collect()]
    assert (long[0], long[-1], len(long), short, none) == (text[0], text[-1], 403, "short", None)
