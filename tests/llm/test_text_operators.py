"""Operators on texts against plain brute-force versions. All texts are made up."""

from __future__ import annotations

import math
import random
import re
import string
import zlib
from collections import Counter

import numpy as np
import pytest

from staycast.llm import license_scan, lm_score, near_dup, packing, phrase_index, quality, tokens, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ALNUM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
ODD = [(None, "no id here"), (900, None), (901, ""), (902, " \n\t "), (903, "ÄÖ ß x é"), (904, "word"), (904, "word")]


def prose(seed: int, n: int, vocabulary: int = 300) -> str:
    pick = random.Random(seed)
    return " ".join(f"w{pick.randrange(vocabulary)}" for _ in range(n))


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = WORD.findall((text or "").translate(LOWER))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}


def test_near_duplicates_match_all_pairs(documents):
    pick = random.Random(3)
    texts = []
    for group in range(12):
        words = prose(group, 60).split()
        for copy in range(12):  # chains of texts that drift apart
            texts.append((len(texts), " ".join(words)))
            words[pick.randrange(60)] = f"x{len(texts)}"
    texts += [(200 + i, texts[0][1].upper()) for i in range(90)]
    texts += [(i, t) for i, t in ODD if i is not None]
    sets = {i: shingles(t) for i, t in texts}
    root = {i: i for i in sets}

    def top(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                root[high] = low
    found = near_dup.near_duplicates(documents(texts)).collect()
    assert len(found) == len(texts)
    for row in found:
        assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), top(row.doc_id))
        assert row.kept == (row.doc_id == row.component_id)


def test_rows_without_an_id_are_kept_apart(documents):
    texts = [(None, prose(1, 50)), (None, prose(1, 50)), (5, prose(1, 50)), (7, prose(1, 50))]
    found = [tuple(r) for r in near_dup.near_duplicates(documents(texts)).select("doc_id", "component_id", "kept").collect()]
    assert sorted(found, key=str) == [(5, 5, True), (7, 5, False), (None, None, True), (None, None, True)]


def test_copies_with_own_passages_join_their_base_text(documents):
    base = prose(70, 340, 10_000)
    texts = [(0, base)]
    for copy in range(1, 1001):  # 85 % like the base text, about 74 % like each other
        own = " ".join(f"x{copy}y{k}" for k in range(59))
        texts.append((copy, f"{base} {own}" if copy % 2 else f"{own} {base}"))
    assert len(shingles(base)) >= 0.85 * len(shingles(texts[1][1]))
    found = near_dup.near_duplicates(documents(texts)).collect()
    assert len(found) == len(texts)
    assert [r.doc_id for r in found if r.component_id != 0] == []


def test_contamination_matches_a_plain_search(documents, spark):
    items = {1: prose(50, 40), 2: "only four words here", 3: prose(50, 40), 10: "", 11: None}
    texts = [
        (1, prose(60, 30) + " " + items[1][:90] + " " + prose(61, 30)),
        (2, "Only, FOUR words... here! and only four words here"),
        (3, items[1] + " " + items[1]),
        (4, prose(62, 500)),
        *ODD,
    ]
    table = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = phrase_index.contamination(documents(texts), table).collect()
    expected = []
    for i, text in texts:
        words, hit, seen = ALNUM.findall((text or "").translate(LOWER)), set(), set()
        for item, content in items.items():
            own = ALNUM.findall((content or "").translate(LOWER))
            width = min(13, len(own))
            for k in range(len(own) - width + 1 if own else 0):
                for at in range(len(words) - width + 1):
                    if words[at : at + width] == own[k : k + width]:
                        hit.update(range(at, at + width))
                        seen.add(str(item))
        expected.append((i, len(words), len(hit), sorted(seen)))
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))


def test_phrases_with_slack_are_found_nearby(documents):
    phrases = phrase_index.Phrases(
        np.concatenate([phrase_index.split(phrase_index.pa.array(["red green blue"]), phrase_index.ALNUM).hashes]),
        np.array([0]), np.array([3]), np.array([7]),
    )
    index = phrase_index.build_index(documents([(1, "red very green blue"), (2, "red and then some more green blue")]))
    assert phrase_index.find(index, phrases).count() == 0
    assert phrase_index.find(index, phrases, slack=1).count() == 1


def test_moved_words_match_a_plain_search(documents, spark):
    pick, items = random.Random(3), {i: prose(70 + i, 30, 40) for i in range(4)}
    texts = []
    for i in range(60):
        words = items[i % 4].split()[: pick.randrange(3, 30)]
        for _ in range(pick.randrange(4)):  # words that were put in, or swapped with the next
            at = pick.randrange(len(words) - 1)
            words[at : at + 2] = pick.choice([[words[at], "new", words[at + 1]], [words[at + 1], words[at]]])
        texts.append((i, " ".join(words)))
    table = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = phrase_index.contamination(documents(texts), table, width=6, slack=1).collect()

    def near(phrase: list[str], words: list[str]) -> bool:
        return any(
            all(w in words[max(at + j - 1, 0) : max(at + j + 2, 0)] for j, w in enumerate(phrase))
            for at in range(-1, len(words))
        )

    expected = {}
    for i, text in texts:
        runs = {item: [own.split()[k : k + 6] for k in range(25)] for item, own in items.items()}
        expected[i] = [str(item) for item, own in runs.items() if any(near(p, text.split()) for p in own)]
    assert {r.doc_id: r.near_ids for r in found} == expected
    assert all(set(r.item_ids) <= set(r.near_ids) for r in found)
    assert sum(r.item_ids != r.near_ids for r in found) > 5


def test_phrases_are_cut_into_blocks(spark):
    items = {i: prose(i, n) for i, n in enumerate([0, 3, 13, 14, 400, 20, 1, 60])}
    table = spark.createDataFrame([*items.items(), (None, "no id")], "item_id long, text string").repartition(3)
    blocks = list(phrase_index.phrase_blocks(table, most=50))
    assert len(blocks) > 8 and max(len(b.words) for b in blocks) <= 50 + 12
    found = sorted(
        (int(i), b.words[a : a + n].tolist()) for b in blocks for a, n, i in zip(b.starts, b.lengths, b.items)
    )
    expected = []
    for i, text in items.items():
        words = phrase_index.split(phrase_index.pa.array([text]), phrase_index.ALNUM).hashes.tolist()
        expected += [(i, words[k : k + 13]) for k in range(max(len(words) - 12, min(len(words), 1)))]
    assert found == sorted(expected)


def test_license_phrases_and_rules(documents):
    phrases = {"under the mit license": "mit", "cc by nc": "cc-by-nc"}
    texts = [
        (1, "Released under the MIT License. Again, under the MIT license!"),
        (2, "GNU General Public License, version 3 or later"),
        (3, "Photos: CC BY-NC-SA 4.0"),
        (4, "SPDX-License-Identifier: BSD-3-Clause"),
        (5, "mit dem Zug"),
        *ODD,
    ]
    found = {r.doc_id: r for r in license_scan.scan(documents(texts), phrases).collect()}
    labels = {i: {d.label for d in r.found} for i, r in found.items()}
    assert [d.start for d in found[1].found if d.form == "phrase"] == [1, 6]
    assert labels[2] == {"gpl-3"} and labels[3] == {"cc-by-nc", "cc-by-nc-sa"}
    assert labels[4] == {"bsd-3-clause"} and found[4].found[0].form == "tag"
    assert all(not labels[i] for i in (5, 900, 901, 902, 903, 904))
    assert len(license_scan.rules({})) > 200


def test_licenses_without_their_name_and_plain_sentences(documents):
    texts = [
        (1, "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\")"),
        (2, "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
        (3, "SPDX-License-Identifier: MIT"),
        (4, "SPDX-License-Identifier: MIT-0"),
        (5, "Das Spiel endete mit 0 Punkten."),
        (6, "The operator lost its rail licence and runs FreeBSD on its servers."),
    ]
    found = license_scan.scan(documents(texts), {}).collect()
    assert {r.doc_id: {d.label for d in r.found} for r in found} == {1: {"mit"}, 2: {"bsd"}, 3: {"mit"}, 4: {"mit-0"}, 5: set(), 6: set()}


def spellings(name: str) -> set[str]:
    """Every text that a licence name stands for, versions with and without the word."""
    part = re.search(r"\(\?:([^()]*)\)(\??)|\[(\w+)\]|([\w ])\?|#", name)
    if not part:
        return {name.strip()}
    group, optional, letters, letter = part.groups()
    if group is not None:
        choices = [*group.split("|"), *([""] if optional else [])]
    else:
        choices = letters or ([letter, ""] if letter else ["version ", ""])
    return set().union(*(spellings(name[: part.start()] + c + name[part.end() :]) for c in choices))


def test_every_license_name_is_found_alone(documents):
    rules = [[part.strip() for part in line.split("|", 2)] for line in license_scan.LICENSES.strip().splitlines()]
    names = [(label, text) for label, _, name in rules for text in sorted(spellings(name))]
    assert {("cpl-1", "common public license 1.0"), ("cc0-1", "creative commons zero")} <= set(names)
    found = license_scan.scan(documents([(i, text) for i, (_, text) in enumerate(names)]), {}).collect()
    labels = {r.doc_id: {d.label for d in r.found} for r in found}
    assert [(*name, labels[i]) for i, name in enumerate(names) if name[0] not in labels[i]] == []


def test_token_counts_and_pieces_match_the_library(documents, vocabulary):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(vocabulary)
    texts = [(1, prose(1, 9000)), (2, "a" * 70_000), (3, "x <|endoftext|> y  \n\n z"), (4, "日本語 " * 3000), *ODD]

    def ids(text: str | None) -> list[int]:
        return library.encode(text or "", add_special_tokens=False).ids

    found = tokens.token_counts(documents(texts), vocabulary).collect()
    expected = [(i, len((t or "").encode()), len(ids(t))) for i, t in texts]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))

    packed = packing.pack(packing.token_pieces(documents(texts), vocabulary)).toPandas()
    assert packed.length.sum() == sum(n + 1 for _, _, n in expected)
    for _, own in packed.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum().tolist()[:-1]] and own.length.sum() <= 2048
    whole = np.array([*ids(texts[0][1]), 0], "<u4")
    for row in packed[packed.doc_id == 1].itertuples():
        assert zlib.crc32(whole[row.start : row.start + row.length].tobytes()) == row.ids_crc32


def test_best_fit_fills_sequences():
    sizes = [random.Random(9).randrange(1, 2049) for _ in range(3000)]
    bins = packing.best_fit(sizes, 2048)
    assert sorted(i for b in bins for i in b) == list(range(3000))
    assert max(sum(sizes[i] for i in b) for b in bins) <= 2048
    fewest = max(math.ceil(sum(sizes) / 2048), sum(size > 1024 for size in sizes))
    assert len(bins) <= 1.05 * fewest


def test_text_scores_count_all_training_words(documents):
    training = [(i, prose(i, 80)) for i in range(60)]
    texts = [*training[:5], (99, "w1 never seen W2"), *ODD]
    counts = Counter(w for _, t in training for w in [*WORD.findall(t), None])
    total, distinct = sum(counts.values()), len(counts)
    expected = []
    for i, text in texts:
        own = [*WORD.findall((text or "").translate(LOWER)), None]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in own)
        expected.append((str(i), len(own), sum(w in counts for w in own), total, pytest.approx(base)))
    found = lm_score.text_scores(documents(texts), documents(training)).collect()
    key = lambda r: (r[0], r[1])
    assert sorted([(str(r.doc_id), *r[1:5]) for r in found], key=key) == sorted(expected, key=key)
    assert all(r.score < 0 for r in found)
    empty = lm_score.text_scores(documents(texts), documents([])).collect()
    assert len(empty) == len(texts) and all(math.isfinite(r.score) for r in empty)


def test_quality_and_toxicity_learn_from_labels(documents, spark):
    pick = random.Random(5)
    texts, quality_labels, toxic_labels = [], [], []
    for i in range(1500):
        good, toxic = i % 3 > 0, i % 4 == 0
        text = prose(i, 80).replace("w1", "W1") + "." if good else "$$ 11 %% " * 30 + str(i)
        texts.append((i, text + (" you " + pick.choice(["idiot", "filth"]) if toxic else "")))
        quality_labels.append((i, int(good)))
        toxic_labels.append((i, int(toxic)))
    table = documents([*texts, *ODD])
    learnt = spark.createDataFrame(quality_labels[:1200], "doc_id long, label int")
    scores = {r.doc_id: r.score for r in quality.quality_scores(table, learnt).collect()}
    assert all((scores[i] >= 0.3) == bool(y) for i, y in quality_labels[1200:])
    assert all(0 <= s <= 1 for s in scores.values())
    learnt = spark.createDataFrame(toxic_labels[:1200], "doc_id long, label int")
    flagged = {r.doc_id: r.flagged for r in toxicity.toxicity_scores(table, learnt).collect()}
    wrong = [i for i, y in toxic_labels[1200:] if flagged[i] != bool(y)]
    assert len(wrong) <= 6  # of 300 texts of random words
    assert not any(flagged[i] for i, _ in ODD)
    kept = toxicity.keep_clean(table, learnt)
    assert kept.columns == table.columns and kept.where("doc_id is null").count() == 1


def test_kinds_of_toxic_texts_in_two_languages(documents, spark):
    pick, texts, labels = random.Random(8), [], []
    slurs = {"a": ["blork", "snarg", "frump"], "b": ["zwölt", "grüf", "mäck"]}  # made-up insults
    for i in range(1200):
        lang, toxic = "ab"[i % 2], i % 5 == 0
        words = [f"{lang}{pick.randrange(200)}" for _ in range(25)]
        texts.append((i, " ".join(words + (pick.sample(slurs[lang], 2) if toxic else []))))
        labels.append((i, int(toxic)))
    table = documents(texts + [texts[0]] * 3000)  # one labelled id on most rows
    learnt = spark.createDataFrame(labels[:900], "doc_id long, label int")
    found = {r.doc_id: r for r in toxicity.toxicity_scores(table, learnt).collect()}
    assert sum(found[i].flagged != bool(y) for i, y in labels[900:]) <= 3
    kinds = {"a": set(), "b": set()}
    for i, y in labels[900:]:
        if y:
            kinds["ab"[i % 2]].add(found[i].kind_1 > found[i].kind_2)
    assert len(kinds["a"]) == len(kinds["b"]) == 1 and kinds["a"] != kinds["b"]


def test_empty_tables_give_empty_results(documents, spark, vocabulary):
    none = documents([])
    labels = spark.createDataFrame([], "doc_id long, label int")
    items = spark.createDataFrame([], "item_id long, text string")
    results = [
        near_dup.near_duplicates(none),
        phrase_index.contamination(none, items),
        license_scan.scan(none, {}),
        tokens.token_counts(none, vocabulary),
        packing.pack(packing.token_pieces(none, vocabulary)),
        quality.quality_scores(none, labels),
        toxicity.toxicity_scores(none, labels),
        lm_score.text_scores(none, none),
    ]
    assert [r.count() for r in results] == [0] * len(results)
