"""Document operators against brute force and library results, on real tables and odd rows."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from forgepulse.llm import jobs, language, licences, mixing, pieces, private_data, sharding, simhash, token_files
from forgepulse.llm.word_cache import WordCache, in_portions

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
# made up for these tests
ODD_TEXTS = [
    None, "", " ", "\n", "one", "one two", "Same text here today", "Same text here today", "  two  spaces ", "a \n b\n\nc", "tab\tand\xa0nbsp", "▁ literal ▁▁ marks",
    "x" * 300_000, "İstanbul ÉCOLE ²³ ½", "日本語の文章です。", "mail a.b@c.example.org, b@c; +44 (20) 7946-0958 10.0.0.256 10.0.0.1.2.3.4.5 4111 1111 1111 1111 4111-1111-1111-1112",
    "a@b.c@d.e.f x%y@z.q account no: 12345678-99 http://user:pw@host.example/path 1 2 3 +1 +12 <|endoftext|> <s> </s>", "emoji 👩‍👩‍👧 é ́", "0" * 40, "1.2.3.4" * 30,
]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i if i % 7 else None, t, f"s{i % 3}" if i % 5 else None, "x" if i % 4 else None, i, 1.5) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows + rows[-1:], "doc_id long, text string, source string, lang string, size int, score double")


@pytest.fixture(scope="module")
def empty(odd):
    return odd.limit(0)


@pytest.fixture(scope="module")
def texts(spark, data_root):
    return {r["doc_id"]: r["text"] or "" for r in jobs.documents(spark, f"{data_root}/odd").collect()}


def brute_fingerprint(text):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORDS.findall(text or "")]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_fingerprints_and_components(spark, data_root, texts):
    got = {r["doc_id"]: r for r in jobs.simhash_near_duplicates(spark, f"{data_root}/odd").collect()}
    prints = {d: brute_fingerprint(t) for d, t in texts.items()}
    assert {d: r["fingerprint"] for d, r in got.items()} == {d: f"{p:016x}" for d, p in prints.items()}
    ids = sorted(prints)
    values = np.array([prints[d] for d in ids], np.uint64)
    near = np.bitwise_count(values[:, None] ^ values) <= 3
    label = np.arange(len(ids))
    while True:
        lower = np.where(near, label, len(ids)).min(axis=1)
        if (lower == label).all():
            break
        label = lower
    assert [got[d]["component_id"] for d in ids] == [ids[i] for i in label]


def test_fingerprints_of_odd_rows(odd, empty):
    rows = simhash.near_duplicates(odd).collect()
    assert len(rows) == odd.count()
    assert {r["fingerprint"] for r in rows} == {f"{brute_fingerprint(t):016x}" for t in ODD_TEXTS}
    assert simhash.near_duplicates(empty).count() == 0


def test_fingerprint_lookups_are_not_broadcast(spark, capsys):
    """Spark takes the lookups for no larger than the fingerprints that they come from."""
    simhash.fingerprint_links(spark.range(1000).select(F.xxhash64("id").alias("fingerprint"))).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def spans(text):
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def valid(kind, found):
        digits = re.sub("[^0-9]", "", found)
        if kind == "ip":
            return all(int(p) <= 255 for p in found.split("."))
        if kind == "card":
            total = sum(int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(digits[::-1]))
            return 12 <= len(digits) <= 19 and total % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    found = [(k, *m.span()) for k, rule in plain.items() for m in re.finditer(rule, text) if valid(k, m[0])]
    return sorted(found, key=lambda s: (s[1], list(plain).index(s[0])))


def test_private_spans_match_patterns(texts):
    rng = np.random.default_rng(1)
    noise = ["".join(rng.choice(list("019.@+- (ab%"), 60)) for _ in range(3000)]
    for text in [*ODD_TEXTS, *texts.values(), *noise]:
        found = private_data.private_spans(text)
        assert [s for s in found if s[0] in private_data.KINDS[:4]] == spans(text or "")


def test_private_data_job_and_mask(spark, data_root, texts, odd, empty):
    for row in jobs.personal_data(spark, f"{data_root}/odd").collect():
        own = spans(texts[row["doc_id"]])
        assert row["base_sha256"] == hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in own).encode()).hexdigest()
        assert [row[f"n_{k}"] for k in ("email", "ip", "card", "phone")] == [sum(s[0] == k for s in own) for k in ("email", "ip", "card", "phone")]
    masked = private_data.mask_private_data(odd)
    assert masked.columns == odd.columns and masked.count() == odd.count()
    assert private_data.mask("to a.b@c.example.org now") == "to [EMAIL] now"
    assert private_data.mask('key token = "04dbebab91ab85687d33" end') == 'key token = "[ACCOUNT]" end'
    assert private_data.mask(None) is None and private_data.mask_private_data(empty).count() == 0


def test_announced_identifiers_end_where_they_end():
    # made-up identifiers
    for text, want in {
        "account 12345678 was closed by the customer after the bank sent a letter": "account [ACCOUNT] was closed by the customer after the bank sent a letter",
        "account holder 12345678 left": "account holder [ACCOUNT] left", "IBAN GB82 WEST 1234 5698 7654 32 is mine": "IBAN [ACCOUNT] is mine",
        "Tax ID 12-3456789, API key: ab12cd34ef56 and API Key ab12cd34ef56": "Tax ID [ACCOUNT], API key: [ACCOUNT] and API Key [ACCOUNT]",
        "İ Account No. 1234 5678 at once": "İ Account No. [ACCOUNT] at once",
    }.items():
        assert private_data.mask(text) == want


def test_mix_of_whole_documents_keeps_long_ones(spark):
    # one document for every few shards: each fills its cell, and the first source's rate is far below a half
    rows = [(i, "w " * 1000, "b") for i in range(60)] + [(i, "w " * 20, "a") for i in range(60, 3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    options = {"weights": (5, 1)}
    target = {r["source"]: r["target"] for r in mixing.mix_sources(docs, **options).select("source", "target").distinct().collect()}
    words = Counter()
    for r in mixing.mixed_documents(docs, **options).collect():
        words[r["source"]] += len(r["text"].split())
    assert all(abs(words[s] - target[s]) <= 0.1 * target[s] for s in target), (words, target)


def test_mix_meets_targets(spark, data_root):
    rows = jobs.source_mix(spark, f"{data_root}/sf0.01").collect()
    sizes, taken, targets = Counter(), Counter(), {}
    for r in rows:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        targets[r["source"]] = r["target"]
        assert 0 <= r["taken"] <= 3 * r["size"]
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    open_, want, left = set(order), {}, sum(sizes.values())
    while open_:
        share = {s: left * weights[s] / sum(weights[o] for o in open_) for s in open_}
        full = {s for s in open_ if share[s] >= 3 * sizes[s]}
        for s in full or open_:
            want[s] = 3 * sizes[s] if full else share[s]
        left -= sum(want[s] for s in full)
        open_ = open_ - full if full else set()
    for s in order:
        assert targets[s] == pytest.approx(want[s])
        assert taken[s] == pytest.approx(want[s], rel=0.02, abs=64)
    again = jobs.source_mix(spark, f"{data_root}/sf0.01").collect()
    assert sorted(map(str, again)) == sorted(map(str, rows))


def test_mix_of_odd_rows(odd, empty):
    rows = mixing.mix_sources(odd).collect()
    assert sorted(r["size"] for r in rows) == sorted(len(WORDS.findall(t or "")) for t in [*ODD_TEXTS, ODD_TEXTS[-1]])
    assert mixing.mixed_documents(odd).columns == odd.columns
    assert mixing.mix_sources(empty).count() == 0


def test_award_matches_highest_quotients(spark):
    rng = np.random.default_rng(3)
    claims = [round(float(c), 3) for c in rng.pareto(1, 40) * 20]
    blocks = round(sum(claims))
    won = Counter()
    for _ in range(blocks):
        best = max(range(len(claims)), key=lambda i: (claims[i] / (2 * won[i] + 1), -i))
        won[best] += 1
    for within in ((), ("g",)):
        parties = spark.createDataFrame([(1, i, c, blocks) for i, c in enumerate(claims)], "g int, i int, claim double, blocks int")
        got = {r["i"]: r["quota"] for r in mixing.award_blocks(parties, within, ("i",)).collect()}
        assert got == {i: won[i] for i in range(len(claims))}


@pytest.mark.parametrize("part", ["sf0.01", "odd"])
def test_shards_are_even_and_gapless(spark, data_root, part):
    rows = jobs.balanced_shards(spark, f"{data_root}/{part}").collect()
    docs = {r["doc_id"]: r["text"] or "" for r in jobs.documents(spark, f"{data_root}/{part}").collect()}
    slots, sizes, counts, group = defaultdict(list), Counter(), Counter(), defaultdict(set)
    for r in rows:
        text = docs[r["doc_id"]]
        assert (r["size"], r["text_crc32"]) == (len(text.encode()) + 8, zlib.crc32(text.encode()))
        slots[r["shard"]].append(r["slot"])
        sizes[r["shard"]] += r["size"]
        counts[r["shard"]] += 1
        group[text].add(r["shard"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) == set(range(24))
    assert max(sizes.values()) < 1.1 * sum(sizes.values()) / 24 < 1.2 * min(sizes.values())
    assert all(len(s) == 1 for s in group.values())


def test_heavy_group_is_split(spark, odd, empty):
    rows = [(i, "the same text" if i % 3 == 0 else f"text {i}") for i in range(3000)]
    got = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), shards=8, bundles_per_shard=16).collect()
    counts = Counter(r["shard"] for r in got)
    assert max(counts.values()) < 1.2 * 3000 / 8
    assert sharding.shard_documents(odd).count() == odd.count() and sharding.shard_documents(empty).count() == 0


def test_languages_of_held_out_documents(spark, data_root):
    truth = {r["doc_id"]: r["lang"] for r in jobs.documents(spark, f"{data_root}/sf0.01").collect()}
    held = [r for r in jobs.document_languages(spark, f"{data_root}/sf0.01").collect() if r["held_out"]]
    assert all(zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2 for r in held)
    assert sum(r["lang_pred"] == truth[r["doc_id"]] for r in held) >= 0.97 * len(held)


def test_word_cache_is_bounded_in_bytes():
    learned = []

    def letters(words):
        learned.extend(words)
        return np.array([len(w) for w in words]), [np.frombuffer("".join(words).encode(), np.uint8)]

    cache = WordCache(letters, most=100_000)
    for i in range(40):  # unbroken strings, as in base64 blocks
        words = [f"{i}{'x' * 2000}", "common", f"{i}y"]
        lengths, (found,) = cache(pa.array(words * 2))
        assert found.tobytes().decode() == "".join(words * 2) and lengths.tolist() == [len(w) for w in words * 2]
        assert cache.held <= 100_000
    assert 1 < learned.count("common") < 10


def test_portions_cover_all_texts():
    texts = pa.array(["a" * 10, None, "b" * 50, "", "c"] * 3).slice(1)
    parts = list(in_portions(texts, 20))
    assert [t for p in parts for t in p.to_pylist()] == [t or "" for t in texts.to_pylist()]
    assert all(len(p) == 1 or sum(map(len, p.to_pylist())) <= 20 for p in parts)


def test_predictions_keep_columns_of_any_name(spark):
    docs = spark.createDataFrame([(1, "one two", "en", "x", "y"), (2, "uno dos", "es", None, "z")], "doc_id long, text string, lang string, `a.b` string, _language string")
    found = language.identify_languages(docs, language.fit_languages(docs)).orderBy("doc_id").collect()
    assert [tuple(r)[:5] for r in found] == [(1, "one two", "en", "x", "y"), (2, "uno dos", "es", None, "z")]


@pytest.mark.parametrize("text,want", [  # made-up secrets and clean sentences
    ("password: hunter2secret", "password: [ACCOUNT]"), ("api_key=sk_live_AbCdEfGhIjKlMnOp.", "api_key=[ACCOUNT]."), ('{"Secret Key": "a1_b2-c3/d4"}', '{"Secret Key": "[ACCOUNT]"}'),
    ("the password: required for entry", None), ("a secret = something well-known", None), ("a token of thanks, 2 of them", None), ("password: short1", None), ("token: Authentication", None),
])
def test_announced_secrets(text, want):
    assert private_data.mask(text) == (want or text)


def test_language_gradients():
    rng = np.random.default_rng(0)
    reader = language.Reader.fresh(5, rng)
    reader.table, reader.gates, reader.candidate = (w.astype(float) for w in (reader.table / 8, reader.gates, reader.candidate))
    rows, goal = language._padded(["abc", "de", "éa"]), rng.standard_normal((3, 3, 5))
    kept = []
    reader.read(rows, kept)
    slopes = reader.learn(rows, kept, goal)
    for weights, slope, at in ((reader.gates, slopes[1], (2, 7)), (reader.candidate, slopes[2], (1, 3)), (reader.table, slopes[0], (ord("b"), 4))):
        values = []
        for step in (1e-2, -1e-2):
            weights[at] += step
            values.append((reader.read(rows) * goal).sum())
            weights[at] -= step
        assert (values[0] - values[1]) / 2e-2 == pytest.approx(slope[at], rel=0.02, abs=1e-3)


def test_languages_of_odd_rows(odd, empty):
    found = language.identify_languages(odd, language.fit_languages(odd)).collect()
    for r in found:
        assert (r["lang_pred"] == "und") == (not any(map(str.isalpha, r["text"] or ""))) and 0 <= r["score"] <= 1
    assert language.fit_languages(empty) is None
    assert {r["lang_pred"] for r in language.identify_languages(odd, None).collect()} == {"und"}


def test_pieces_match_the_library(spark, data_root, texts, odd):
    library = sentencepiece.SentencePieceProcessor(model_file=jobs.tokenizer_file(jobs.PIECE_MODEL))
    for row in jobs.document_pieces(spark, f"{data_root}/odd").collect():
        ids = library.encode(texts[row["doc_id"]], add_bos=True, add_eos=True)
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(library.decode(ids).encode()).hexdigest()
    found = pieces.encode_pieces(odd, jobs.tokenizer_file(jobs.PIECE_MODEL)).collect()
    want = Counter(np.array(library.encode(t or "", add_bos=True, add_eos=True), "<u4").tobytes() for t in [*ODD_TEXTS, ODD_TEXTS[-1]])
    assert Counter(bytes(r["ids"]) for r in found) == want


@pytest.mark.parametrize("text", [t for t in ODD_TEXTS if t and len(t) < 1000])
def test_piece_spans(text):
    with open(jobs.tokenizer_file(jobs.PIECE_MODEL), "rb") as file:
        encoder = pieces.PieceEncoder(file.read())
    ((ids, sizes),) = encoder.encode(pa.array([text]))
    whole = encoder._encode_whole(text)
    assert ids.tolist() == whole[0].tolist() and sizes.tolist() == whole[1].tolist()
    assert sizes.sum() == len(text.encode())
    ends = [p.end for p in encoder.library.encode(text, return_type="proto").pieces]
    whole_characters = ids > 258  # the library gives all bytes of a character that it had to split to the last of them
    assert (np.cumsum(sizes)[whole_characters] == np.array(ends)[whole_characters]).all()


@pytest.mark.parametrize("rule", ["nfkc", "nmt_nfkc_cf"])
def test_character_map(rule):
    library = sentencepiece.SentencePieceNormalizer(rule_name=rule, add_dummy_prefix=False, escape_whitespaces=False, remove_extra_whitespaces=False)
    from sentencepiece import sentencepiece_model_pb2

    spec = sentencepiece_model_pb2.ModelProto.FromString(library.serialized_model_proto()).normalizer_spec
    own = pieces.CharacterMap(spec.precompiled_charsmap)
    for text in ("Ｆｕｌｌ ﬁne ①② ｶﾞ é Straße ㍿ ½", "plain text", "　wide"):
        normal, origins = own.normalise(text.encode())
        assert normal.decode() == library.normalize(text)
        assert len(origins) == len(normal) + 1 and (np.diff(origins) >= 0).all()


def test_signs_that_end_words_make_no_new_words():
    with open(jobs.tokenizer_file(jobs.WORD_TOKENIZER), "rb") as file:
        tokens = token_files.WordTokens(file.read())
    # made-up texts: signs after letters, apostrophes, accents of their own, special tokens in and out of place
    texts = [
        "walk naïve été end", "Walk!! naïve%%% été;) end", "don't. it's'! o'. A.B. x.'s \u00c9T\u00c9, e\u0301. =\u0338 <. 9, \u01c6! ",
        "word<|endoftext|> more, <|ENDOFTEXT|>! a<|startoftext|>\n b|> c", "", " \n ", "ÿþß- ÷. ×! ",
    ]
    tokens.encode(pa.array(texts[:1]))
    known = set(tokens.cache.index)
    tokens.encode(pa.array(texts[1:2]))
    assert set(tokens.cache.index) - known == {"!!", "%%%", ";)"}
    lengths, ids = tokens.encode(pa.array(texts))
    want = [tokens.library.encode(t, add_special_tokens=False).ids for t in texts]
    assert lengths.tolist() == list(map(len, want)) and ids.tolist() == sum(want, [])


def test_token_files(spark, data_root, texts, odd, empty, tmp_path):
    library, start = Tokenizer.from_file(jobs.tokenizer_file(jobs.WORD_TOKENIZER)), 0
    rows = jobs.token_file_contents(spark, f"{data_root}/odd").orderBy("doc_id").collect()
    assert [r["doc_id"] for r in rows] == sorted(texts)
    for row in rows:
        ids = np.array([*library.encode(texts[row["doc_id"]], add_special_tokens=False).ids, 2], "<u4")
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    token_files.write_token_files(odd, jobs.tokenizer_file(jobs.WORD_TOKENIZER), f"{tmp_path}/odd", file_ids=50)
    found = token_files.read_token_files(spark, f"{tmp_path}/odd").collect()
    want = Counter(np.array([*library.encode(t or "", add_special_tokens=False).ids, 2], "<u4").tobytes() for t in [*ODD_TEXTS, ODD_TEXTS[-1]])
    assert Counter(bytes(r["ids"]) for r in found) == want
    token_files.write_token_files(empty, jobs.tokenizer_file(jobs.WORD_TOKENIZER), f"{tmp_path}/none")
    assert token_files.read_token_files(spark, f"{tmp_path}/none").count() == 0


def test_packed_blocks():
    ids = np.random.default_rng(0).integers(0, 1 << 32, 1000, dtype=np.uint32)
    file = token_files.pack(ids, 64)
    assert (token_files.unpack(file) == ids).all()
    assert (token_files.unpack(file, 3, 2) == ids[192:320]).all()
    assert len(token_files.unpack(token_files.pack(ids[:0]))) == 0


def test_licence_notices(spark, data_root, odd, empty):
    kinds = {"CC BY-NC": "cc-by-nc", "MIT License": "mit", "Apache License": "apache-2.0", "GNU General": "gpl"}
    docs = jobs.documents(spark, f"{data_root}/sf0.01").collect()
    want = {(r["doc_id"], f) for r in docs for k, f in kinds.items() if r["text"] and k.lower() in r["text"].lower()}
    found = {(r["doc_id"], r["family"]) for r in jobs.licence_notices(spark, f"{data_root}/sf0.01").collect()}
    assert len(want & found) >= 0.95 * len(want) and len(found - want) <= 0.02 * len(want)
    assert licences.find_licences(odd).count() == 0 and licences.find_licences(empty).count() == 0


def test_notices_within_long_paragraphs(spark):
    # made-up documents, each with a notice in the midst of a long paragraph
    rng = np.random.default_rng(6)
    words = [[f"word{i}" for i in rng.integers(0, 5000, 120)] for _ in range(200)]
    rows = [(i, " ".join([*w[:60], "Released under the MIT License.", *w[60:]])) for i, w in enumerate(words)]
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["family"]) for r in found) == [(i, "mit") for i in range(200)]


# usual notices as they stand in source files, wrapped, with a made-up text around some of them
NOTICES = {
    "gpl": "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n# the Free Software Foundation, either version 3 of the License.",
    "bsd": "All rights reserved.\n\nRedistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are\nmet:\n\n1. Keep this text",
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\"), to deal",
    "apache-2.0": " * Licensed under the Apache License, Version 2.0 (the \"License\");\n * you may not use this file except in compliance with the License.",
    "lgpl": "This library is free software; you can redistribute it and/or\r\nmodify it under the terms of the GNU Lesser General Public\r\nLicense as published by the Free Software Foundation.",
    "agpl": "Released under the GNU Affero General Public\nLicense.",
    "cc-by": "Licensed under CC BY 4.0.",
    "cc-by-sa": "This work is licensed under CC BY-SA 4.0.",
    "cc-by-nd": "Licensed under a Creative Commons\nAttribution-NoDerivatives 4.0 International License.",
    "mpl-2.0": "SPDX-License-Identifier: MPL-2.0\nimport os",
}
NO_NOTICES = [
    "This package is not released under the MIT License.", "It is not licensed under the Apache License, Version 2.0.",
    "The conditions of the city are met with the license plates under the bridge of the free world.", None, "", "\n\n \n",
]


def test_wrapped_and_denied_notices(spark):
    texts = [*NOTICES.values(), *NO_NOTICES]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in licences.find_licences(docs).collect()}
    assert {i: r["family"] for i, r in found.items()} == dict(enumerate(NOTICES))
    assert all(r["probability"] > 0.5 and r["overlap"] >= 0.6 for r in found.values())
