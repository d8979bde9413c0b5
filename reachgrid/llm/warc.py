"""Write web pages as WARC records and read archives back, in parallel.

Archives are plain WARC 1.1 files, written through Spark's own committer. Pages with
equal payloads share one response record; the others are revisit records.

Reading splits files anywhere, at the bytes that begin a record. Such bytes can also
stand inside a payload, so each is only a candidate: its header gives the offset where
the next record begins. Starting from the beginning of a file, pointer jumping over
these offsets finds the records that are really there. Runs of candidates that follow
each other directly are jumped over at once, so an ordinary archive takes one round.

Defined results: a null payload is empty; a null URL is left out of the header; a null
identifier is written and read as null. Rows with equal identifiers and payloads are all
responses. Bytes after the last reachable record are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from reachgrid.llm.scratch import Scratch

BEGIN = "WARC/1.1\r\n"
BREAK = "\r\n\r\n"
#: Smaller payloads are always written out.
LEAST_SHARED = 100


def write_warc(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
               date: str = "2024-01-01T00:00:00Z") -> None:
    """Write a record for every page to archives in folder ``path``."""
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.regexp_replace(url_col, r"[\r\n]", "").alias("url"),
                        F.coalesce(F.col(payload_col), F.lit("")).alias("payload"))
    rows = rows.withColumn("digest", F.sha2(F.encode("payload", "UTF-8"), 256)).withColumn("size", F.octet_length("payload"))
    first = rows.where(F.col("size") >= LEAST_SHARED).groupBy(F.col("digest").alias("shared")).agg(
        F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies")).where("copies > 1 and first_id is not null")
    # Copies are few as a rule. As a table of known size they are sent to the pages, whose payloads then stay where they are.
    scratch = Scratch(pages.sparkSession)
    rows = rows.join(scratch.table(first, "shared"), F.col("digest") == F.col("shared"), "left")
    revisit = F.col("shared").isNotNull() & ~F.col("id").eqNullSafe(F.col("first_id"))
    line = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))
    urn = lambda number: F.concat(F.lit("<urn:page:"), number.cast("string"), F.lit(">"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size").cast("string"), F.lit(BREAK))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("payload")))
    record = F.concat(
        F.lit(BEGIN), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")), line("WARC-Record-ID", urn(F.col("id"))),
        line("WARC-Date", F.lit(date)), line("WARC-Target-URI", F.col("url")), line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        line("WARC-Refers-To", F.when(revisit, urn(F.col("first_id")))),
        line("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        line("Content-Type", F.lit("application/http;msgtype=response")), line("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"), block)
    with scratch.freed_shuffles():
        rows.select(record.alias("record")).write.option("lineSep", BREAK).text(path)
    scratch.drop("shared")


def _field(text: str, name: str) -> Column:
    return F.nullif(F.regexp_extract(text, rf"(?im)^{name}: *([^\r\n]*)", 1), F.lit(""))


def _chunks(spark: SparkSession, path: str) -> DataFrame:
    """The text between one record beginning and the next: file, split, place (their order), body, size."""
    lines = spark.read.option("lineSep", BEGIN).text(path)
    return lines.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
                        F.monotonically_increasing_id().alias("place"), F.col("value").alias("body"),
                        F.octet_length("value").cast("long").alias("size"))


def _in_file() -> WindowSpec:
    """Chunks of a file in their order."""
    return Window.partitionBy("file").orderBy("split", "place")


def _start() -> Column:
    """Offset in the file of the mark before a chunk; negative for what stands before the first mark."""
    return F.sum(F.col("size") + len(BEGIN)).over(_in_file()) - F.col("size") - 2 * len(BEGIN)


def _with_payload(records: DataFrame) -> DataFrame:
    """Replace ``body`` by the payload: what follows the WARC and the HTTP header, without the closing break."""
    before = F.length("head") + F.length("http") + 2 * len(BREAK)
    payload = F.substr("body", before + 1, F.length("body") - before - len(BREAK))
    return records.withColumn("payload", payload).drop("body")


def _parsed(chunks: DataFrame) -> DataFrame:
    """Header fields of each candidate, and size and digest of its payload if the chunk is one whole record."""
    rows = chunks.withColumns({"head": F.substring_index("body", BREAK, 1), "http": F.substring_index(F.substring_index("body", BREAK, 2), BREAK, -1)})
    needed = F.octet_length("head") + 2 * len(BREAK) + _field("head", "Content-Length").try_cast("long")
    rows = _with_payload(rows.withColumn("needed", needed).withColumn("whole", F.coalesce(needed == F.col("size"), F.lit(False))))
    return rows.withColumns({
        "payload_bytes": F.when(F.col("whole"), F.octet_length("payload")).cast("long"),
        "payload_digest": F.when(F.col("whole"), F.sha2(F.encode("payload", "UTF-8"), 256))}).drop("payload")


def _records(scratch: Scratch, chunks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The candidates that are records, by pointer jumping from the start of each file, and all candidates."""
    rows = chunks.withColumn("start", _start()).withColumn("next", F.col("start") + len(BEGIN) + F.col("needed"))
    rows = rows.where("start >= 0").withColumn("follows", F.coalesce(F.lag("next").over(_in_file()) == F.col("start"), F.lit(False)))
    rows = scratch.table(rows.withColumn("after", F.lead("start").over(_in_file())), "candidates")
    # A run begins where a candidate does not follow the one before it, and where a jump lands.
    lands = rows.where("next != after").select("file", F.col("next").alias("start")).distinct().withColumn("landed", F.lit(True))
    rows = rows.join(lands, ["file", "start"], "left")
    run = F.max(F.when(~F.col("follows") | F.col("landed"), F.col("start"))).over(_in_file())
    rows = scratch.table(rows.withColumn("run", run).drop("follows", "landed", "after"), "runs")
    jumps = rows.groupBy("file", "run").agg(F.max_by("next", "start").alias("next"))
    jumps = scratch.table(jumps.join(jumps.select("file", F.col("run").alias("next")), ["file", "next"], "left_semi"), "jumps_0")
    reached, known, turn = scratch.table(rows.where("start = 0").select("file", "run"), "reached_0"), 0, 0
    while (now := reached.count()) > known:
        known, turn = now, turn + 1
        onward = reached.join(jumps, ["file", "run"]).select("file", F.col("next").alias("run"))
        reached = scratch.table(reached.union(onward).distinct(), f"reached_{turn}")
        far = jumps.select("file", F.col("run").alias("next"), F.col("next").alias("far"))
        jumps = scratch.table(jumps.join(far, ["file", "next"]).select("file", "run", F.col("far").alias("next")), f"jumps_{turn}")
    return rows.join(reached, ["file", "run"], "left_semi"), rows


def read_warc(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """All records in ``path``: page_id, url, record_type, refers_to, payload_bytes, payload_digest (and payload).

    Size and digest are those of the page's full payload: computed from it for
    responses, taken from the header for revisits, whose ``payload`` is null. Without
    ``with_payload``, payloads are checked where they are read and not kept.
    """
    scratch = Scratch(spark)
    records, candidates = _records(scratch, _parsed(_chunks(spark, path)))
    # Payloads to put together: all that are asked for, or those that hold the mark of a beginning.
    wanted = records if with_payload else records.where("not whole")
    owners = wanted.select("file", "start", F.col("start").alias("owner"), F.col("next").alias("owner_next"), "head", "http")
    # Which chunks belong to them is found without their text, so that no other text is moved.
    places = ["file", "split", "place"]
    parts = candidates.select(*places, "start").join(wanted.select("file").distinct(), "file", "left_semi").join(owners, ["file", "start"], "left")
    last = lambda name: F.last(name, ignorenulls=True).over(_in_file())
    parts = parts.withColumns({"owner": last("owner"), "owner_next": last("owner_next")}).where("start < owner_next")
    parts = _chunks(spark, path).join(scratch.table(parts, "parts"), places)
    together = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("start", "body"))), lambda p: p["body"]), BEGIN)
    built = parts.groupBy("file", "owner").agg(together.alias("body"), F.max("head").alias("head"), F.max("http").alias("http"))
    built = _with_payload(built).select("file", F.col("owner").alias("start"), "payload")

    records = records.join(built, ["file", "start"], "left")
    revisit = _field("head", "WARC-Type") == "revisit"
    page = lambda name: F.regexp_extract(F.coalesce(_field("head", name), F.lit("")), r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    stated = F.regexp_extract(_field("head", "WARC-Payload-Digest"), "^sha256:(.*)$", 1)
    return records.select(
        page("WARC-Record-ID").alias("page_id"), _field("head", "WARC-Target-URI").alias("url"), _field("head", "WARC-Type").alias("record_type"),
        page("WARC-Refers-To").alias("refers_to"),
        F.when(revisit, _field("http", "Content-Length").cast("long")).otherwise(F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes")).alias("payload_bytes"),
        F.when(revisit, stated).otherwise(F.coalesce(F.sha2(F.encode("payload", "UTF-8"), 256), "payload_digest")).alias("payload_digest"),
        *([F.when(~revisit, F.col("payload")).alias("payload")] if with_payload else []))
