"""Operators that compare documents with one another, against brute force on small tables."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from ledgerflow.llm import components, decontamination, repeats, sharding, simhash, warc
from ledgerflow.session import fresh_folder

from tests.conftest import spark

SCHEMA = "doc_id long, text string"


def test_components_reach_the_smallest_node(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, 50), (50, 100), (7, 7), (None, 3)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {row["node"]: row["component"] for row in found} == {i: 1 for i in range(1, 41)} | {50: 50, 100: 50}
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).isEmpty()


def test_near_duplicates_equal_brute_force(spark):
    draw = random.Random(3)
    texts = [None, "", "one", "one two"]
    for _ in range(30):
        words = [draw.choice("abcdefghij") * draw.randint(1, 3) for _ in range(120)]
        for _ in range(4):
            words[draw.randrange(120)] = "zz"
            texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)) * 2, SCHEMA)
    marks = [simhash.fingerprint(text, 3) for text in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, other in enumerate(marks) if (mark ^ other).bit_count() <= 2) for mark in marks]
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == 2 * len(texts)
    assert {row["doc_id"]: row["component_id"] for row in found} == dict(enumerate(group))
    assert sorted(row["doc_id"] for row in simhash.without_near_duplicates(docs).collect()) == sorted(set(group))
    assert simhash.near_duplicates(docs.limit(0)).isEmpty()


def test_one_of_each_group_stays_without_or_with_repeated_ids(spark):
    one, two, three, four = (" ".join(f"{word}{i}" for i in range(50)) for word in ("one", "two", "three", "four"))
    rows = [(None, one), (None, one), (None, two), (1, two), (7, three), (7, four), (7, four), (8, three), (None, None)]
    kept = simhash.without_near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {tuple(row) for row in kept} == {(None, one), (1, two), (7, three), (7, four), (None, None)} and len(kept) == 5


def test_gray_index_finds_all_that_are_near():
    draw = random.Random(4)
    codes = {draw.getrandbits(64)}
    while len(codes) < 300:
        codes.add(draw.choice(sorted(codes)) ^ 1 << draw.randrange(64))
    for code in sorted(codes)[:40]:
        index = simhash.GrayIndex(np.array(sorted(codes), np.uint64))
        assert sorted(index.take(code, 3)) == sorted(x for x in codes if (x ^ code).bit_count() <= 3)


def test_large_groups_are_dealt_out_again(spark):
    draw = random.Random(8)
    codes = [draw.getrandbits(64)]
    while len(codes) < 200:
        code = draw.choice(codes) if draw.random() < 0.9 else draw.getrandbits(64)
        for _ in range(draw.choice((1, 2, 3))):
            code ^= 1 << draw.randrange(64)
        codes.append(code)
    signed = spark.createDataFrame([(code - (code >> 63 << 64),) for code in {*codes}], "simhash long")

    def groups(largest):
        found = components.connected_components(simhash.fingerprint_links(signed, 2, largest)).collect()
        return {row["node"]: row["component"] for row in found}

    whole = groups(simhash.LARGEST_GROUP)
    assert groups(3) == whole and len(whole) > 100


def _repeats(texts: list[str | None], length: int) -> list[tuple[int, bytes]]:
    seen, results = set(), []
    for text in texts:
        content = (text or "").encode()
        gone = set()
        for i in range(len(content) - length + 1):
            piece = content[i : i + length]
            gone |= set(range(i, i + length)) if piece in seen else set()
            seen.add(piece)
        results.append((len(gone), bytes(x for i, x in enumerate(content) if i not in gone)))
    return results


def test_repeats_equal_brute_force(spark):
    draw = random.Random(5)
    passage = "".join(draw.choice("abcdé ") for _ in range(260))
    texts = [None, "", "short", passage, passage, "x" * 350, "ab" * 300, passage[20:180] + "tail" * 40]
    texts += ["".join(draw.choice("abc") for _ in range(300)) + passage[draw.randrange(90) :] for _ in range(20)]
    found = repeats.remove_repeats(spark.createDataFrame(list(enumerate(texts)), SCHEMA)).collect()
    assert {row["row"]["doc_id"]: (row["n_removed"], bytes(row["kept"])) for row in found} == dict(enumerate(_repeats(texts, 100)))


def test_repeats_of_rows_that_share_an_id(spark):
    draw = random.Random(7)
    passage = "".join(draw.choice("abcdef ") for _ in range(150))
    docs = spark.createDataFrame([(1, passage), (1, passage), (None, passage), (2, None)], SCHEMA)
    found = repeats.remove_repeats(docs).collect()
    assert sorted(row["n_removed"] for row in found) == [0, 0, 150, 150]
    assert repeats.without_repeats(docs).count() == 2
    assert repeats.remove_repeats(docs.limit(0)).isEmpty()


def test_contained_items_equal_brute_force(spark):
    draw = random.Random(6)
    sentence = lambda n: [f"w{draw.randrange(4000)}" for _ in range(n)]
    items = [sentence(n) for n in (3, 5, 9, 20, 40, 60)]
    texts = []
    for item in items * 6:
        copy = list(item)
        copy[draw.randrange(len(copy))] = "changed"
        texts.append(" ".join(sentence(200) + draw.choice([item, copy]) + sentence(200)))
    docs = spark.createDataFrame([*enumerate(texts), (900, None), (901, ""), (902, "!!")], SCHEMA)
    table = spark.createDataFrame([*enumerate(map(" ".join, items)), (50, " ".join(items[0]).upper()), (51, None)], "item_id long, text string")

    def shingles(words, length):
        return {tuple(words[i : i + length]) for i in range(max(1, len(words) - length + 1))}

    def share(item, words):
        length = min(5, len(item))  # an item of three words is contained wherever they follow each other
        return len(shingles(item, length) & shingles(words, length)) / len(shingles(item, length))

    expected = {(d, i) for d, text in enumerate(texts) for i, item in enumerate(items) if share(item, text.split()) >= 0.8}
    assert any(i == 0 for _, i in expected)
    found = decontamination.contained_items(docs, table).collect()
    assert {(row["doc_id"], row["item_id"]) for row in found} == expected and len(found) == len(expected)
    assert decontamination.decontaminated(docs, table).count() == len(texts) + 3 - len({d for d, _ in expected})


def test_long_items_and_odd_ids_are_found(spark, monkeypatch):
    long = " ".join(f"w{i}" for i in range(20_000))
    items = spark.createDataFrame([(1, long), (2, "one two three four five six"), (2, "six five four three two one"), (None, "red green blue pink grey black")], "item long, body string")
    docs = spark.createDataFrame([(1, f"start {long} end"), (2, "six five four three two one"), (3, "red green blue pink grey black"), (None, "one two three four five six")], SCHEMA)
    expected = {(1, 1), (2, 2), (3, None), (None, 2)}
    for shingles in (decontamination.BLOCK_SHINGLES, 5_000):
        monkeypatch.setattr(decontamination, "BLOCK_SHINGLES", shingles)
        found = decontamination.contained_items(docs, items, item_id_column="item", item_text_column="body").collect()
        assert {(row["doc_id"], row["item_id"]) for row in found} == expected and len(found) == 4
    assert decontamination.contained_items(docs.limit(0), items, item_id_column="item", item_text_column="body").isEmpty()
    assert decontamination.contained_items(docs, items.limit(0), item_id_column="item", item_text_column="body").isEmpty()


@pytest.mark.parametrize("count", [0, 3, 24, 1000])
def test_shards_hold_the_mixture(spark, count):
    rows = [(i if i % 50 else None, None if i % 10 == 9 else "big" if i % 3 else "small") for i in range(count)]
    placed = sharding.interleaved_shards(spark.createDataFrame(rows, "doc_id long, source string"), 8, rows_per_block=100).collect()
    shards = [[row for row in placed if row["shard"] == shard] for shard in range(8)]
    sizes = [len(shard) for shard in shards]
    assert sum(sizes) == count and max(sizes) - min(sizes) <= 1
    assert all(sorted(row["slot"] for row in shard) == list(range(len(shard))) for shard in shards)
    for source in (None, "big", "small"):
        held = [sum(row["source"] == source for row in shard) for shard in shards]
        assert max(held) - min(held) <= 2


def test_archives_give_back_their_captures(spark):
    long = "WARC/1.1\r\n\r\né" * 200
    rows = [(1, "http://a.example/1", long), (2, "http://a.example/2", long), (3, None, None), (4, "x", "short"), (5, "y", "short"), (5, "y", "short")]
    captures = spark.createDataFrame([(i, uri, "2025-01-01T00:00:00Z", text) for i, uri, text in rows], "capture_id long, uri string, date string, payload string")
    folder = fresh_folder(spark, "archives-test")
    warc.write_archives(captures, folder)
    found = sorted(warc.assemble_transactions(warc.read_records(spark, folder)).collect(), key=lambda row: row["capture"]["record_id"])
    assert len(found) == len(rows)
    for (number, uri, text), row in zip(rows, found):
        capture = row["capture"]
        assert capture["record_id"] == f"urn:capture:{number}" and capture["target_uri"] == uri
        assert capture["payload_digest"] == "sha1:" + hashlib.sha1((text or "").encode()).hexdigest()
        assert row["request"]["http_header"].startswith("GET /") and row["metadata"]["payload"].startswith(b"payload-bytes: ")
        if number == 1:
            assert (capture["record_type"], capture["refers_to"], bytes(capture["payload"])) == ("revisit", "urn:capture:2", b"")
        else:
            assert (capture["record_type"], capture["refers_to"], bytes(capture["payload"])) == ("response", None, (text or "").encode())


def test_texts_are_cut_into_segments_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    rows = spark.range(1000, numPartitions=4).mapInArrow(counted, "id long")
    assert repeats._written_from_kept(rows, lambda kept: kept.repartitionByRange("id"), "counted").count() == 1000
    assert seen.value == 1000
