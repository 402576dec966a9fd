"""Task ledger and topic jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.functions.ids import child_task_id, message_id_order
from tradelake.operators import ledger, messages
from tradelake.operators.ledger import subtask_envelopes
from tradelake.session import new_run_dir
from tradelake.sources.topics import TopicLog, last_millisecond
from tradelake.tables import read_table


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "task_events")


# The status rules as SQL: the last status-setting event per task by seq,
# where a success that ends a load also marks its master done.
TASK_STATE_SQL = """
with ev as (
  select * from task_events qualify row_number() over (partition by seq order by ts) = 1
), parent as (
  select task_id, max(parent_task_id) as parent_task_id from ev group by task_id
), acts as (
  select seq, task_id, event, end_flag, error_message, message_id from ev
  union all
  select seq, master_task_id, 'master_done', true, null, null from ev
  where event = 'succeeded' and coalesce(end_flag, false) and master_task_id is not null
), folded as (
  select task_id,
         arg_max(struct_pack(seq := seq, event := event, end_flag := end_flag, err := error_message), seq)
           filter (where event in ('registered', 'spawned', 'picked', 'failed', 'succeeded', 'master_done')) as last,
         arg_max_null(message_id, seq) filter (where event in ('registered', 'picked')) as message_id
  from acts group by task_id
)
select p.task_id, p.parent_task_id,
       case when f.last.event in ('registered', 'spawned') then 'NEW'
            when f.last.event = 'picked' then 'PROGRESS'
            when f.last.event = 'failed' then 'ERROR'
            when f.last.event = 'succeeded' then
              case when not coalesce(f.last.end_flag, false) and p.parent_task_id is null then 'SPAWN SUBTASKS' else 'DONE' end
            when f.last.event = 'master_done' then 'DONE' end as status,
       case when f.last.event = 'failed' then f.last.err end as error_message,
       f.message_id, f.last.seq as last_seq
from parent p left join folded f using (task_id)
"""


def task_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each task's latest status, error and message id by the status rules."""
    return ledger.task_state(events(spark, data_dir)).drop("last_ts")


# Waiting or running tasks and seconds since their status changed, as SQL.
STALLED_TASKS_SQL = "with state as (" + TASK_STATE_SQL + """),
ev as (select * from task_events qualify row_number() over (partition by seq order by ts) = 1),
latest as (select max(ts) as now from task_events)
select s.task_id, s.status, e.ts as last_ts,
       cast((epoch_us(l.now) - epoch_us(e.ts)) // 1000000 as bigint) as stalled_seconds
from state s join ev e on e.seq = s.last_seq cross join latest l
where s.status in ('NEW', 'PROGRESS')
"""


def stalled_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tasks waiting or stuck in progress, and for how long, measured up to
    the newest event in the log."""
    ev = events(spark, data_dir)
    now = ev.agg(F.max("ts")).first()[0]
    return ledger.stalled_tasks(ev, now)


# Each root's status and its descendants' outcomes, as SQL.
MASTER_STATUS_SQL = "with state as (" + TASK_STATE_SQL + """),
ev as (select * from task_events qualify row_number() over (partition by seq order by ts) = 1),
members as (select distinct task_id, master_task_id from ev where master_task_id is not null),
counted as (
  select m.master_task_id,
         count(*) as descendants,
         count(*) filter (where s.status = 'DONE') as done,
         count(*) filter (where s.status = 'ERROR') as errors,
         count(*) filter (where s.status is null or s.status not in ('DONE', 'ERROR')) as open
  from members m left join state s on s.task_id = m.task_id
  group by m.master_task_id
)
select r.task_id as root_task_id, r.status,
       cast(coalesce(c.descendants, 0) as integer) as descendants, cast(coalesce(c.done, 0) as integer) as done,
       cast(coalesce(c.errors, 0) as integer) as errors, cast(coalesce(c.open, 0) as integer) as open,
       coalesce(c.descendants, 0) > 0 and coalesce(c.done, 0) = coalesce(c.descendants, 0) as all_done
from state r left join counted c on c.master_task_id = r.task_id
where r.parent_task_id is null
"""


def master_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each root task's status and the outcome counts of its descendants."""
    return ledger.master_status(events(spark, data_dir))


def task_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parent, root and depth of every task, from parent links alone."""
    return ledger.task_lineage(events(spark, data_dir))


def task_details(envelopes: DataFrame) -> DataFrame:
    """Per task id: type and message of its earliest envelope, topic and
    message id of its latest."""
    decoded = messages.decode_envelopes(envelopes).filter(F.col("task_id").isNotNull())
    order = F.struct(F.col("published_at"), message_id_order(F.col("message_id")))
    return decoded.groupBy("task_id").agg(
        F.min_by(F.struct("task_type", "message"), order).alias("first"),
        F.max_by(F.struct("topic", "message_id"), order).alias("last"),
    ).select(
        "task_id",
        F.col("first.task_type").alias("task_type"),
        F.col("first.message").alias("message"),
        F.col("last.topic").alias("topic"),
        F.col("last.message_id").alias("message_id"),
    )


def task_lookup(
    spark: SparkSession, data_dir: str, task_ids: DataFrame | None = None, parent_task_id: str | None = None
) -> DataFrame:
    """Current status of each task with its registered details; optionally
    only the tasks in ``task_ids`` (a ``task_id`` column) or the children of
    ``parent_task_id``."""
    state = ledger.task_state(events(spark, data_dir)).select("task_id", "parent_task_id", "status", "error_message")
    if task_ids is not None:
        state = state.join(task_ids.select("task_id"), "task_id", "left_semi")
    if parent_task_id is not None:
        state = state.filter(F.col("parent_task_id") == F.lit(parent_task_id))
    details = task_details(read_table(spark, data_dir, "task_messages"))
    return state.join(details, "task_id", "left").select(
        "task_id", "parent_task_id", "status", "error_message", "task_type", "message", "topic", "message_id"
    )


def append_rows(ev: DataFrame) -> DataFrame:
    """New ledger rows for spawned tasks, each flagged when its id collides
    with a registered task or was spawned under two parents."""
    ev = ledger.unique_events(ev)
    existing = ev.filter(F.col("event") == "registered").select("task_id").distinct().withColumn("_exists", F.lit(True))
    spawned = ev.filter(F.col("event") == "spawned").groupBy("task_id").agg(
        F.min("parent_task_id").alias("parent_task_id"),
        F.countDistinct("parent_task_id").alias("_parents"),
    )
    return spawned.join(existing, "task_id", "left").select(
        "task_id",
        "parent_task_id",
        F.lit(ledger.NEW).alias("status"),
        (F.coalesce(F.col("_exists"), F.lit(False)) | (F.col("_parents") > 1)).alias("collision"),
    )


def append_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append spawned tasks to the ledger as plain inserts; a batch with any
    colliding id writes nothing."""
    rows = append_rows(events(spark, data_dir))
    out = new_run_dir(spark, "append_unique")
    if rows.filter("collision").limit(1).count() == 0:
        rows.select("task_id", "parent_task_id", "status").write.mode("append").parquet(f"{out}/task_status")
        rows.select("task_id").write.mode("append").parquet(f"{out}/task_details")
    return rows


PENDING_MESSAGES_SQL = """
with per_message as (
  select topic, consumer_group, message_id,
         count(*) filter (where kind = 'delivered') as times_delivered,
         count(*) filter (where kind = 'acked') as acks,
         min(ts) filter (where kind = 'delivered') as first_delivered
  from deliveries group by all
), ranked as (
  select *, row_number() over (
    partition by topic, consumer_group
    order by cast(split_part(message_id, '-', 1) as bigint), cast(split_part(message_id, '-', 2) as bigint), message_id
  ) as rank
  from per_message where times_delivered > 0 and acks = 0
)
select topic, consumer_group, message_id, cast(rank as integer) as rank,
       cast(times_delivered as integer) as times_delivered, first_delivered
from ranked where rank <= 10
"""


def pending_messages(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """First ``count`` pending messages per topic and consumer group."""
    return messages.pending_messages(read_table(spark, data_dir, "deliveries"), count)


CONSUMER_LAG_SQL = """
with msgs as (
  select distinct topic, message_id,
         try_cast(split_part(message_id, '-', 1) as bigint) as ms,
         try_cast(split_part(message_id, '-', 2) as bigint) as n
  from task_messages
), topics as (
  select topic, count(*) as length,
         arg_min(message_id, struct_pack(ms := ms, n := n)) as first_id,
         arg_max(message_id, struct_pack(ms := ms, n := n)) as last_id
  from msgs group by topic
), per_message as (
  select topic, consumer_group, message_id,
         try_cast(split_part(message_id, '-', 1) as bigint) as ms,
         try_cast(split_part(message_id, '-', 2) as bigint) as n,
         bool_or(kind = 'delivered') as delivered, bool_or(kind = 'acked') as acked
  from deliveries group by all
), groups as (
  select topic, consumer_group,
         arg_max(message_id, struct_pack(ms := ms, n := n)) filter (where delivered) as last_delivered_id,
         max(struct_pack(ms := ms, n := n)) filter (where delivered) as last_order,
         count(*) filter (where delivered and not acked) as pending
  from per_message group by all
)
select g.topic, g.consumer_group, coalesce(t.length, 0) as length, t.first_id, t.last_id, g.last_delivered_id,
       g.pending,
       (select count(*) from msgs m where m.topic = g.topic
          and (g.last_order is null or struct_pack(ms := m.ms, n := m.n) > g.last_order)) as lag
from groups g left join topics t on t.topic = g.topic
"""


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic length and bounds, and each group's progress and lag."""
    return messages.consumer_lag(read_table(spark, data_dir, "task_messages"), read_table(spark, data_dir, "deliveries"))


def request_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user request checked by its type, with defaults filled."""
    return messages.request_validate(read_table(spark, data_dir, "task_messages"))


TASK_ROUTE_SQL = """
with t as (
  select message_id,
         case when json_valid(header) then json_extract_string(header, '$.id') end as task_id,
         case when json_valid(header) then json_extract_string(header, '$.type') end as task_type
  from task_messages where topic = 'tasks_topic'
)
select message_id, task_id, task_type,
       case task_type
         when 'UploadSecuritiesDictionary' then 'moex' when 'UploadMoexDictionaries' then 'moex'
         when 'SecuritiesHistorySub' then 'moex' when 'SecuritiesHistory' then 'moex_hist'
         when 'FinamSecPrepare' then 'finam_prepare' when 'FinamSecDiv' then 'finam_div' end as handler,
       case when task_type in ('UploadSecuritiesDictionary', 'UploadMoexDictionaries', 'SecuritiesHistorySub',
                               'SecuritiesHistory', 'FinamSecPrepare', 'FinamSecDiv') then null
            when task_type = 'RetryTask' then 'No task settings["type"] found for RetryTask'
            else 'No task settings found for ' || coalesce(task_type, 'None') end as error_message
from t
"""


def task_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each work message routed to its handler kind, or its error."""
    return messages.task_route(read_table(spark, data_dir, "task_messages"))


DATE_FANOUT_SQL = """
with r as (
  select message_id, json_extract_string(header, '$.id') as task_id,
         coalesce(json_extract_string(message, '$.engine'), 'stock') as engine,
         coalesce(json_extract_string(message, '$.market'), 'shares') as market,
         coalesce(json_extract_string(message, '$.start_date'), '2022-01-01') as s,
         coalesce(json_extract_string(message, '$.end_date'), '2025-01-10') as e
  from task_messages
  where topic = 'front_topic' and json_valid(header)
    and json_extract_string(header, '$.type') = 'SecuritiesHistory' and json_valid(message)
), d as (
  select *, case when regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2}') then try_strptime(s, '%Y-%m-%d')::date end as sd,
            case when regexp_full_match(e, '[0-9]{4}-[0-9]{2}-[0-9]{2}') then try_strptime(e, '%Y-%m-%d')::date end as ed
  from r
)
select message_id, task_id, engine, market, cast(day as date) as trade_date
from d, lateral (select unnest(generate_series(sd, ed, interval 1 day)) as day)
where sd is not null and ed is not null and sd <= ed
"""


def date_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """One request per calendar day of every history backfill request."""
    return messages.date_fanout(read_table(spark, data_dir, "task_messages"))


def subtask_spawn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child tasks of valid history and dividend-screen requests, appended to
    the ledger and the work topic. Ids are stable, so a replay spawns the
    same children."""
    envelopes = read_table(spark, data_dir, "task_messages")
    children = messages.subtask_spawn(envelopes, read_table(spark, data_dir, "securities_dict")).select("parent_task_id", "child_key", "child_type", "child_task_id", "master_task_id", "message", "status")
    out = new_run_dir(spark, "subtask_spawn")
    children.write.mode("overwrite").parquet(f"{out}/children")
    written = spark.read.parquet(f"{out}/children")
    written.select(
        F.col("child_task_id").alias("task_id"), "parent_task_id", "status"
    ).write.mode("append").parquet(f"{out}/task_status")
    # The children follow everything that the topics hold.
    TopicLog(spark, f"{out}/tasks_topic", last_millisecond(envelopes)).append("subtasks", subtask_envelopes(written))
    return written


def task_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both ledger tables upserted from every front-topic envelope."""
    front = read_table(spark, data_dir, "task_messages").filter(F.col("topic") == messages.FRONT_TOPIC)
    rows = ledger.task_register(front)
    out = new_run_dir(spark, "task_register")
    rows.write.mode("overwrite").parquet(f"{out}/ledger")
    written = spark.read.parquet(f"{out}/ledger")
    written.select("task_id", "parent_task_id", "status", "error_message").write.mode("overwrite").parquet(
        f"{out}/task_status"
    )
    written.select("task_id", "topic", "message_id", "message", "header").write.mode("overwrite").parquet(
        f"{out}/task_details"
    )
    return written


def publish_envelopes(requests: DataFrame, topic: str = messages.FRONT_TOPIC) -> DataFrame:
    """Envelopes for validated requests: header with exactly id and type,
    message with every parameter as a string."""
    header = F.to_json(F.struct(F.col("task_id").alias("id"), F.col("task_type").alias("type")))
    return requests.select(
        F.col("message_id").alias("source_message_id"),
        F.lit(topic).alias("topic"),
        header.alias("header"),
        F.to_json("params").alias("message"),
    )


def envelope_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append an envelope for every valid request to the front topic folder."""
    topic = read_table(spark, data_dir, "task_messages")
    valid = messages.request_validate(topic).filter("valid")
    log = TopicLog(spark, f"{new_run_dir(spark, 'envelope_publish')}/front_topic", last_millisecond(topic))
    return log.append("requests", publish_envelopes(valid))


def retry_envelopes(ev: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Work envelopes of the tasks whose last event is a failure, unchanged."""
    last = ev.groupBy("task_id").agg(F.max_by(F.struct("event", "error_message", "seq"), "seq").alias("last"))
    lost = last.filter(F.col("last.event").isin("failed", "raised"))
    work = envelopes.filter(F.col("topic") == messages.TASKS_TOPIC)
    sent = messages.decode_envelopes(work).filter("task_id is not null").groupBy("task_id").agg(
        F.max_by(F.struct("message_id", "header", "message"), message_id_order(F.col("message_id"))).alias("sent")
    )
    return lost.join(sent, "task_id").select(
        "task_id",
        F.col("last.event").alias("last_event"),
        F.col("last.error_message").alias("error_message"),
        F.col("last.seq").alias("last_seq"),
        F.col("sent.message_id").alias("source_message_id"),
        F.lit(messages.TASKS_TOPIC).alias("topic"),
        F.col("sent.header").alias("header"),
        F.col("sent.message").alias("message"),
    )


def retry_failed_tasks(spark: SparkSession, data_dir: str, topic_dir: str | None = None) -> DataFrame:
    """Put tasks that failed, or whose handler raised, back on the work topic
    and set them to NEW in the ledger.

    A failure is retried once: the topic folder ``topic_dir`` keeps the number
    of the failing event beside each envelope, and a rerun, also one after a
    crash, sends only what is not there yet. By default the folder is new.
    """
    ev, envelopes = events(spark, data_dir), read_table(spark, data_dir, "task_messages")
    out = new_run_dir(spark, "retry_failed_tasks")
    log = TopicLog(
        spark, topic_dir or f"{out}/{messages.TASKS_TOPIC}", last_millisecond(envelopes),
        "task_id string, last_event string, error_message string, last_seq bigint",
    )
    lost, failure = retry_envelopes(ev, envelopes), ["task_id", "last_seq"]
    log.append(out.rsplit("-", 1)[-1], lost.join(log.read().select(failure), failure, "left_anti"))
    retried = log.read().join(lost.select(failure), failure, "left_semi")
    state = ledger.task_state(ev).join(retried.select("task_id", F.lit(True).alias("retried")), "task_id", "left")
    state.select(
        "task_id",
        "parent_task_id",
        F.when(F.col("retried"), F.lit(ledger.NEW)).otherwise(F.col("status")).alias("status"),
        F.when(F.col("retried").isNull(), F.col("error_message")).alias("error_message"),
    ).write.mode("overwrite").parquet(f"{out}/task_status")
    return retried.select(
        "task_id", "last_event", "error_message", "source_message_id", "topic", "header", "message", "message_id"
    )


def lost_requests(envelopes: DataFrame, deliveries: DataFrame, group: str = "worker_1") -> DataFrame:
    """Requests that ``group`` took from the front topic and never relayed.

    A delivered request is not read again, acknowledged or not, so without a
    copy on the work topic it is lost. Of requests with the same header and
    message only the newest is listed.
    """
    taken = deliveries.filter((F.col("topic") == messages.FRONT_TOPIC) & (F.col("consumer_group") == group))
    taken = taken.groupBy("message_id").agg(
        F.bool_or(F.col("kind") == "delivered").alias("delivered"), F.bool_or(F.col("kind") == "acked").alias("acknowledged")
    )
    front = envelopes.filter(F.col("topic") == messages.FRONT_TOPIC).select(
        "message_id", F.get_json_object("header", "$.id").alias("task_id"), "header", "message"
    )
    requests = front.filter("task_id is not null").join(taken.filter("delivered"), "message_id")
    newest = requests.groupBy("header", "message").agg(
        F.max_by(F.struct("message_id", "task_id", "acknowledged"), message_id_order(F.col("message_id"))).alias("last")
    )
    relayed = envelopes.filter(F.col("topic") == messages.TASKS_TOPIC)
    return without_copies(newest, relayed).select(
        F.col("last.message_id").alias("source_message_id"), "last.task_id", "last.acknowledged",
        F.lit(messages.TASKS_TOPIC).alias("topic"), "header", "message",
    )


def without_copies(envelopes: DataFrame, others: DataFrame) -> DataFrame:
    """The ``envelopes`` whose header and message are in none of the ``others``."""
    known = others.select(F.col("header").alias("_header"), F.col("message").alias("_message"))
    same = F.col("header").eqNullSafe(F.col("_header")) & F.col("message").eqNullSafe(F.col("_message"))
    return envelopes.join(known, same, "left_anti")


def recover_requests(spark: SparkSession, envelopes: DataFrame, deliveries: DataFrame, ev: DataFrame, out: str) -> DataFrame:
    """Put lost requests on the work topic below ``out`` and set their tasks to
    NEW in the ledger there, adding those that it lacks.

    What the topic folder already holds counts as relayed, so a rerun in the
    same folder, also one after a crash, publishes no request twice. Returns
    all requests recovered in that folder.
    """
    log = TopicLog(
        spark, f"{out}/{messages.TASKS_TOPIC}", last_millisecond(envelopes), "task_id string, acknowledged boolean"
    )
    missing = without_copies(lost_requests(envelopes, deliveries), log.read())
    if not missing.isEmpty():
        log.append(new_run_dir(spark, "recovery").rsplit("-", 1)[-1], missing)
    recovered = log.read()
    tasks = recovered.select("task_id", F.lit(True).alias("recovered")).distinct()
    state = ledger.task_state(ev).join(tasks, "task_id", "full")
    state.select(
        "task_id",
        "parent_task_id",
        F.when(F.col("recovered"), F.lit(ledger.NEW)).otherwise(F.col("status")).alias("status"),
        F.when(F.col("recovered").isNull(), F.col("error_message")).alias("error_message"),
    ).write.mode("overwrite").parquet(f"{out}/task_status")
    return recovered.select("source_message_id", "task_id", "acknowledged", "topic", "header", "message", "message_id")


def recover_lost_requests(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Requests that were taken from the front topic but never relayed, put on
    the work topic. By default the output folder is new."""
    envelopes, deliveries = (read_table(spark, data_dir, name) for name in ("task_messages", "deliveries"))
    return recover_requests(spark, envelopes, deliveries, events(spark, data_dir), out or new_run_dir(spark, "recover_lost_requests"))


# Children whose id is not the MD5 of parent and key, as SQL.
SPAWN_LINEAGE_CHECK_SQL = """
with keyed as (
  select distinct master_task_id as root_task_id, parent_task_id, child_type, child_task_id,
         case when json_valid(message) then case child_type
           when 'SecuritiesHistorySub' then json_extract_string(message, '$.moex_call.query_params.date')
           when 'FinamSecDiv' then json_extract_string(message, '$.secid')
           when 'UploadSecuritiesDictionary' then json_extract_string(message, '$.start') end end as child_key
  from spawned_tasks
), ids as (
  select parent_task_id, child_type, child_key, count(distinct child_task_id) as n from keyed group by all
)
select k.root_task_id, k.parent_task_id, k.child_type, k.child_key, k.child_task_id,
       case when k.child_key is not null then md5(k.parent_task_id || '|' || k.child_key) end as stable_id,
       k.child_key is not null and coalesce(i.n, 0) > 1 as spawned_twice
from keyed k left join ids i using (parent_task_id, child_type, child_key)
where k.child_key is null or k.child_task_id != md5(k.parent_task_id || '|' || k.child_key)
"""
# Where the message of a child holds its key.
CHILD_KEYS = {
    "SecuritiesHistorySub": "$.moex_call.query_params.date",
    "FinamSecDiv": "$.secid",
    "UploadSecuritiesDictionary": "$.start",
}


def spawn_lineage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spawned children whose id is not the stable id of parent and key, and
    whether the same child was spawned under another id too."""
    spawned = read_table(spark, data_dir, "spawned_tasks")
    key = F.lit(None).cast("string")
    for child_type, path in CHILD_KEYS.items():
        key = F.when(F.col("child_type") == child_type, F.get_json_object("message", path)).otherwise(key)
    is_json = F.try_parse_json("message").isNotNull()
    child = ["parent_task_id", "child_type", "child_key"]
    keyed = spawned.select(
        F.col("master_task_id").alias("root_task_id"), "parent_task_id", "child_type",
        F.when(is_json, key).alias("child_key"), "child_task_id",
    ).distinct()
    twice = keyed.filter("child_key is not null").groupBy(*child).agg(
        (F.min("child_task_id") != F.max("child_task_id")).alias("spawned_twice")
    )
    stable_id = F.when(F.col("child_key").isNotNull(), child_task_id(F.col("parent_task_id"), F.col("child_key")))
    odd = keyed.withColumn("stable_id", stable_id).filter(~F.col("child_task_id").eqNullSafe(F.col("stable_id")))
    return odd.join(twice, child, "left").select(
        "root_task_id", *child, "child_task_id", "stable_id", F.coalesce("spawned_twice", F.lit(False)).alias("spawned_twice")
    )
