"""Line deduplication: lines that are nearly alike, in any documents, stay once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import PLAIN, Forest, components, cut, free_name, in_cells, mixed, whole_partition

#: Bytes in a shingle; eight fit one machine word, so shingles are compared exactly.
SHINGLE = 8
BANDS, ROWS = 10, 4
#: Bits of the fixed-size filter that tells whose text to fetch.
FILTER_BITS = 26
#: Lines that one task compares within a band; larger bands are dealt over several.
BAND_ROWS = 4096
_FLUSH = 1 << 20
#: Bytes of lines whose hashes stay in a core's cache while their signatures are computed.
_CACHED = 1 << 17
#: As ``PLAIN``, but line ends stay.
_PLAIN_LINES = PLAIN[:10] + b"\n" + PLAIN[11:]

_random = np.random.default_rng(11)
_FLIPS = _random.integers(0, 2**32, BANDS * ROWS, np.uint32)
_FACTORS = _random.integers(0, 2**31, BANDS * ROWS, np.uint32) * np.uint32(2) + np.uint32(1)


def plain_line(line: str) -> bytes:
    """What lines are compared by: lower case, no ASCII punctuation, single blanks."""
    return b" ".join(line.encode("utf-8", "replace").translate(PLAIN).split())


def line_ids(lines: list[bytes]) -> np.ndarray:
    """A 64-bit id for every plain line; equal lines share it."""
    from xxhash import xxh3_64_intdigest

    return np.array([xxh3_64_intdigest(x) for x in lines], np.uint64).view(np.int64)


def windows(data: bytes) -> np.ndarray:
    """All shingles of a byte string in order, each as one integer."""
    return np.ndarray(max(0, len(data) - SHINGLE + 1), "<u8", data, strides=(1,))


def signature_bands(lines: list[bytes]) -> np.ndarray:
    """MinHash signatures of lines of at least one shingle, hashed by bands: one row for each line."""
    ends = np.cumsum([len(x) for x in lines])
    if len(lines) > 1 and ends[-1] > _CACHED:
        cuts = [0, *np.flatnonzero(np.diff(ends // _CACHED)) + 1, len(lines)]
        return np.concatenate([_bands_of(lines[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)])
    return _bands_of(lines)


def _bands_of(lines: list[bytes]) -> np.ndarray:
    shingles = mixed(windows(b"".join(lines) + bytes(SHINGLE)))
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    sizes = np.array([len(x) for x in lines])
    starts = np.cumsum(sizes) - sizes
    edges = np.stack([starts, starts + sizes - SHINGLE + 1], 1).ravel()
    bands, hashed = np.empty((BANDS, len(lines)), np.uint64), np.empty_like(short)
    for band in range(BANDS):
        value = np.full(len(lines), band, np.uint64)
        for i in range(band * ROWS, (band + 1) * ROWS):
            np.multiply(np.bitwise_xor(short, _FLIPS[i], out=hashed), _FACTORS[i], out=hashed)
            least = np.minimum.reduceat(hashed, edges)[::2]
            value = mixed(value * np.uint64(0x9E3779B97F4A7C15) + least)
        bands[band] = value
    return bands.T.view(np.int64)


def jaccard(a: bytes, b: bytes) -> float:
    """Exact similarity of two plain lines' sets of shingles."""
    x, y = windows(a), windows(b)
    either = len(_distinct(np.concatenate([x, y])))
    return (len(_distinct(x)) + len(_distinct(y)) - either) / max(1, either)


def _distinct(values: np.ndarray) -> np.ndarray:
    """Sorted, each value once; ``np.unique`` hashes, which takes several times as long here."""
    values = np.sort(values)
    fresh = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=fresh[1:])
    return values[fresh]


def _lines(value: str | None) -> list[bytes]:
    """The plain lines of a text, as ``plain_line`` gives them."""
    return [b" ".join(x.split()) for x in value.encode("utf-8", "replace").translate(_PLAIN_LINES).split(b"\n")] if value else []


def _band_rows(min_bytes: int):
    """Documents to ``(band, line)`` rows, for every line long enough to compare."""

    def scan(batches: Iterator) -> Iterator:
        import pyarrow as pa

        def rows(lines: list[bytes]) -> pa.RecordBatch:
            bands = signature_bands(lines)
            return pa.RecordBatch.from_arrays([pa.array(bands.ravel()), pa.array(np.repeat(line_ids(lines), BANDS))], ["band", "line"])

        held: dict[bytes, None] = {}
        size = 0
        for batch in batches:
            for value in batch["text"]:
                for line in _lines(value.as_py()):
                    if len(line) >= min_bytes and line not in held:
                        held[line] = None
                        size += len(line)
                        if size >= _FLUSH:
                            yield rows(list(held))
                            held, size = {}, 0
        if held:
            yield rows(list(held))

    return scan


def _candidates(batches: Iterator) -> Iterator:
    """Pairs of lines that share a band: each with its neighbour, the first and the last of the band.

    These are all pairs of up to four lines.  The lines of larger bands follow
    as rows with their ``band`` and without ``b``, for ``links_between_groups``.
    """
    import pyarrow as pa

    rows = whole_partition(batches)
    if not rows:
        return
    order = np.lexsort((rows["line"], rows["band"]))
    band, line = rows["band"][order], rows["line"][order]
    fresh = np.append(True, (band[1:] != band[:-1]) | (line[1:] != line[:-1]))
    band, line = band[fresh], line[fresh]
    opens = np.flatnonzero(np.append(True, band[1:] != band[:-1]))
    sizes = np.diff(np.append(opens, len(band)))
    first, last = np.repeat(line[opens], sizes), np.repeat(line[opens + sizes - 1], sizes)
    neighbour = np.where(np.append(False, band[1:] == band[:-1]), np.append(line[:1], line[:-1]), line)
    a = np.concatenate([first, neighbour, line])
    b = np.concatenate([line, line, last])
    pairs = np.unique(np.stack([a, b], 1)[a != b], axis=0)
    large = np.repeat(sizes > 4, sizes)
    none, members = pa.nulls(len(pairs), pa.int64()), pa.array(line[large])
    yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1]), none], ["a", "b", "band"])
    yield pa.RecordBatch.from_arrays([members, pa.nulls(len(members), pa.int64()), pa.array(band[large])], ["a", "b", "band"])


def _filter(lines: DataFrame) -> np.ndarray:
    """A bitmap of the lines' ids, whose size is the same for any number of lines."""
    bits = lines.select(F.shiftrightunsigned("line", 64 - FILTER_BITS).alias("bit"))
    words = bits.groupBy(F.shiftright("bit", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits")
    ).toArrow()
    found = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    found[words["word"].to_numpy()] = words["bits"].to_numpy()
    return found.view(np.uint64)


def _occurrences(docs: DataFrame, wanted: np.ndarray, min_bytes: int, schema: str) -> DataFrame:
    """Every comparable line with its place, and its plain text where the filter asks for it."""
    sent = docs.sparkSession.sparkContext.broadcast(wanted)

    def scan(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            rows, places, lines = [], [], []
            for i, value in enumerate(batch["text"]):
                for place, line in enumerate(_lines(value.as_py())):
                    if len(line) >= min_bytes:
                        rows.append(i)
                        places.append(place)
                        lines.append(line)
            if rows:
                ids = line_ids(lines)
                bit = ids.view(np.uint64) >> np.uint64(64 - FILTER_BITS)
                asked = (sent.value[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63))) & np.uint64(1)
                plain = pa.array([x if y else None for x, y in zip(lines, asked.tolist(), strict=True)], pa.binary())
                own = pa.array(rows, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(own), batch["version"].take(own), pa.array(places, pa.int32()), pa.array(ids), plain],
                    ["doc_id", "version", "place", "line", "plain"],
                )

    return docs.mapInArrow(scan, schema)


def similar_lines(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """The candidate pairs ``(a, b)`` whose exact similarity reaches ``threshold``."""

    def check(frames: Iterator) -> Iterator:
        for frame in frames:
            alike = [jaccard(x, y) >= threshold for x, y in zip(frame["x"], frame["y"], strict=True)]
            yield frame.loc[alike, ["a", "b"]]

    left = texts.select(F.col("line").alias("a"), F.col("plain").alias("x"))
    right = texts.select(F.col("line").alias("b"), F.col("plain").alias("y"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y").mapInPandas(check, "a long, b long")


def links_between_groups(lines: list[bytes], groups: np.ndarray, threshold: float, cells: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all groups with lines of similarity ``threshold`` or more, as positions ``(a, b)``.

    Similar lines share one of their rarest shingles at least: of ``n``, the
    first ``n - ceil(threshold * n) + 1``.  Lines that do are compared exactly,
    unless links found before have joined their groups already, or bitmaps of
    their shingles differ in more bits than similar lines have shingles apart.
    With ``cells``, only lines of the same cell are compared.
    """
    n = len(lines)
    cells = np.zeros(n, np.int64) if cells is None else np.unique(cells, return_inverse=True)[1]
    counts = np.array([max(0, len(x) - SHINGLE + 1) for x in lines])
    owner = np.repeat(np.arange(n), counts)
    distinct, code = np.unique(np.concatenate([windows(x) for x in lines]), return_inverse=True)
    kinds = max(1, len(distinct))
    held = _distinct(owner * kinds + code)
    owner, code = held // kinds, held % kinds
    sizes = np.bincount(owner, minlength=n)
    starts = np.cumsum(sizes) - sizes

    bit = (mixed(distinct) >> np.uint64(55))[code]
    maps = np.zeros((n, 8), np.uint64)
    np.bitwise_or.at(maps, (owner, (bit >> np.uint64(6)).astype(np.int64)), np.uint64(1) << (bit & np.uint64(63)))

    shingle, lines_with = np.unique(cells[owner] * kinds + code, return_inverse=True, return_counts=True)[1:]
    order = np.argsort(owner * (n + 1) + lines_with[shingle], kind="stable")
    place = np.arange(len(owner)) - starts[owner]
    rare = order[place <= (sizes - np.ceil(threshold * sizes - 1e-9))[owner]]
    rare = rare[np.argsort(shingle[rare], kind="stable")]
    shingle, owner = shingle[rare], owner[rare]

    def similar(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        ends = np.cumsum(sizes[a])
        pair = np.repeat(np.arange(len(a)), sizes[a])
        wanted = b[pair] * kinds + code[starts[a][pair] + np.arange(len(pair)) - (ends - sizes[a])[pair]]
        found = held[np.minimum(np.searchsorted(held, wanted), len(held) - 1)] == wanted
        shared = np.bincount(pair[found], minlength=len(a))
        return shared / (sizes[a] + sizes[b] - shared) >= threshold

    first, group = np.unique(groups, return_index=True, return_inverse=True)[1:]
    forest, found = Forest(n), [np.empty(0, np.int64)]
    forest.link(np.arange(n), first[group])
    at, apart, waiting, size = np.arange(len(owner)), 1, [], 0
    while len(at):
        at = at[at + apart < len(owner)]
        at = at[shingle[at] == shingle[at + apart]]
        a, b = owner[at], owner[at + apart]
        open_ = forest.root[a] != forest.root[b]
        a, b = a[open_], b[open_]
        differ = np.bitwise_count(maps[a] ^ maps[b]).sum(1, np.int64)
        near = differ <= (1 - threshold) / (1 + threshold) * (sizes[a] + sizes[b]) + 1e-9
        waiting.append(a[near] * n + b[near])
        size += len(waiting[-1])
        apart += 1
        # Two lines meet at several shingles; waiting for more pairs each time compares them only a few times.
        if len(at) and size < _FLUSH and apart & (apart - 1):
            continue
        pairs = _distinct(np.concatenate(waiting))
        pairs = pairs[forest.root[pairs // n] != forest.root[pairs % n]]
        waiting, size = [], 0
        for part in np.split(pairs, np.flatnonzero(np.diff(np.cumsum(sizes[pairs // n]) // _FLUSH)) + 1):
            part = part[similar(part // n, part % n)]
            forest.link(part // n, part % n)
            found.append(part)
    links = np.concatenate(found)
    return links // n, links % n


def _whole_cells(batches: Iterator) -> Iterator:
    """Rows sorted by ``cell`` as tables of about ``_FLUSH`` bytes that split no cell."""
    import pyarrow as pa

    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= _FLUSH:
            table = pa.Table.from_batches(held)
            cell = table["cell"].to_numpy()
            last = int(np.flatnonzero(np.append(True, cell[1:] != cell[:-1]))[-1])
            if last:
                yield table[:last]
            held = table[last:].to_batches()
            size = sum(x.nbytes for x in held)
    if held:
        yield pa.Table.from_batches(held)


def _joined_groups(members: DataFrame, roots: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """``roots`` after all lines of large bands have been compared where a band still has several groups."""

    def search(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for table in _whole_cells(batches):
            root = table["root"].to_numpy()
            a, b = links_between_groups(table["plain"].to_pylist(), root, threshold, table["cell"].to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(root[a]), pa.array(root[b])], ["a", "b"])

    known = members.join(roots, members.line == roots.node, "left").select("band", "line", F.coalesce("root", "line").alias("root"))
    several = known.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high").select("band")
    cells = in_cells(cut(known.join(several, "band")), "band", "line", BAND_ROWS).join(texts, "line")
    cells = cells.select(F.xxhash64("band", "cell").alias("cell"), "root", "plain")
    links = cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(search, "a long, b long")
    joined = cut(components(links)).select(F.col("node").alias("old"), F.col("root").alias("new"))
    moved = roots.join(joined, roots.root == joined.old, "left").select("node", F.coalesce("new", "root").alias("root"))
    return moved.unionByName(joined.select(F.col("old").alias("node"), F.col("new").alias("root")).join(roots, "node", "left_anti"))


def repeated_lines(docs: DataFrame, threshold: float = 0.8, min_bytes: int = 20, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, version, places)``: for each document, the places of lines that stand elsewhere already.

    Of all lines that are connected by similarities of ``threshold`` or more,
    the first stays: the one with the smallest document id, then the smallest
    hash of the text (``version``), then the first place.
    """
    docs = docs.select(F.col(key).alias("doc_id"), F.col(text).cast("string").alias("text")).withColumn("version", F.xxhash64("text"))
    bands = docs.select("text").mapInArrow(_band_rows(min_bytes), "band long, line long")
    shared = cut(bands.repartition("band").mapInArrow(_candidates, "a long, b long, band long").distinct())
    pairs, members = shared.where("b is not null").select("a", "b"), shared.where("b is null").select("band", F.col("a").alias("line"))
    asked = _filter(pairs.select(F.explode(F.array("a", "b")).alias("line")))
    kind = docs.schema["doc_id"].dataType.simpleString()
    lines = cut(_occurrences(docs, asked, min_bytes, f"doc_id {kind}, version long, place int, line long, plain binary"))
    texts = cut(lines.where("plain is not null").groupBy("line").agg(F.min("plain").alias("plain")))
    roots = cut(components(similar_lines(pairs, texts, threshold)))
    roots = cut(_joined_groups(members, roots, texts, threshold))
    spot = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "version", "place")
    named = lines.select("line", spot.alias("spot")).join(roots, F.col("line") == F.col("node"), "left")
    named = named.select(F.coalesce("root", "line").alias("root"), "spot")
    groups = cut(named.groupBy("root").agg(F.min("spot").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    later = named.join(groups, "root").where("spot <> first")
    return later.groupBy("spot.doc_id", "spot.version").agg(F.collect_set("spot.place").alias("places"))


def dedup_lines(docs: DataFrame, threshold: float = 0.8, min_bytes: int = 20, key: str = "doc_id", text: str = "text") -> DataFrame:
    """All documents without the lines that are nearly the same as an earlier one, in any document.

    Lines end at ``\\n`` and are compared without case, ASCII punctuation and
    extra blanks.  Lines under ``min_bytes`` (headings, single words, blank
    lines) say too little to be called copies and always stay.  Every row
    stays, with its columns; one column is added, ``lines_removed``.  A
    document that loses all its lines keeps an empty text, a null text stays
    null, and rows equal in id and text count as one document.
    """
    places, version, other, count = (free_name(docs, x) for x in ("places", "version", "other_id", "lines_removed"))
    found = repeated_lines(docs, threshold, min_bytes, key, text).select(
        F.col("doc_id").alias(other), F.col("version").alias(version), F.col("places").alias(places)
    )
    same = docs[key].eqNullSafe(found[other]) & (F.xxhash64(docs[text].cast("string")) == found[version])
    kept = F.filter(
        F.split(F.col(text).cast("string"), "\n", -1), lambda _, i: ~F.array_contains(F.col(places), i)
    )
    return (
        docs.join(found, same, "left")
        .withColumn(text, F.when(F.col(places).isNull(), F.col(text)).otherwise(F.concat_ws("\n", kept)))
        .withColumn(count, F.coalesce(F.array_size(places), F.lit(0)))
        .select(*docs.columns, count)
    )
