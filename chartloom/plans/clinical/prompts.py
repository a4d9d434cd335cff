"""Answer doctors' questions by retrieving and citing matching records. No text is generated by a model.

Questions are answered in one batch by joining them to the records. :mod:`chartloom.plans.clinical.wordings` lists
the supported question patterns. Every question produces at least one row, with one of these ``status`` values:

- ``answered``: one row per patient, resource, item and reason, citing the latest of ``times`` matching records.
  ``rank`` orders a patient's rows, latest first. A negated question has one row per cohort patient with no match.
- ``nothing_on_record``: the question was parsed, and its patient and topic exist, but no row matches.
- ``unknown_patient`` or ``unknown_topic``: no cohort patient, or no description at all, matches the question. This
  prevents a misspelt drug name from being reported as a drug that no patient has taken.
- ``not_understood``: the question matches no supported pattern.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartloom.errors import InputError
from chartloom.functions.times import (
    UNKNOWN_TIME_SQL,
    as_timestamp_sql,
    midnight,
    utc_date,
    utc_year,
)
from chartloom.operators.columns import union_all
from chartloom.operators.ordered import first_per_key
from chartloom.operators.skew import bloom_filter_rows, lookup_join
from chartloom.plans.clinical.wordings import normalize_text, with_intent
from chartloom.plans.inputs import union_tables
from chartloom.schema import LINE_NO, PATIENT_ID, RESOURCE, Resource
from chartloom.session import run_concurrently, shuffle_partitions
from chartloom.sources.storage import exists, materialize
from chartloom.sources.tables import read_tables

EXAMPLE_PROMPT = "Which treatments were given for chronic sugar imbalance?"

PROMPTS_TABLE = "doctor_prompts.parquet"
PROMPTS_SCHEMA = "prompt_id bigint, asked_at timestamp, question string"

_ENTRY_KEYS = [RESOURCE, "item", "reason"]
_PHRASE_KEYS = [RESOURCE, "field", "phrase"]
_TEXT_KEYS = [RESOURCE, "field", "text"]


def answer_doctor_prompt(
    spark: SparkSession,
    data_dir: str,
    prompt: str = EXAMPLE_PROMPT,
    day: date | None = None,
) -> DataFrame:
    """Answer one question, such as "Who was never prescribed insulin?", with sentences that cite the record.

    "Currently" means at the start of ``day``, by default now.
    """
    asked_at = midnight(day) if day else F.current_timestamp()
    prompts = (
        spark.range(1)
        .select("id", asked_at, F.lit(prompt))
        .toDF("prompt_id", "asked_at", "question")
    )
    return answer_questions(spark, data_dir, prompts).drop("prompt_id")


def answer_doctor_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every question in the ``doctor_prompts`` table as of its ``asked_at`` timestamp."""
    if not exists(spark, f"{data_dir}/{PROMPTS_TABLE}"):
        raise InputError(f"{data_dir} holds no {PROMPTS_TABLE}.")
    return answer_questions(
        spark,
        data_dir,
        spark.read.schema(PROMPTS_SCHEMA).parquet(f"{data_dir}/{PROMPTS_TABLE}"),
    )


def answer_questions(
    spark: SparkSession, data_dir: str, prompts: DataFrame
) -> DataFrame:
    """Answer rows of ``prompt_id``, ``asked_at`` and ``question``, evaluating each distinct intent only once."""
    prompts = materialize(
        with_intent(prompts).withColumn(
            "question", F.expr("md5(to_json(struct(intent)))")
        )
    )
    questions = prompts.select("question", "intent").distinct()
    resource_questions = questions.withColumn(RESOURCE, F.explode("intent.resources"))
    resources = {
        row[0] for row in resource_questions.select(RESOURCE).distinct().collect()
    }
    tables = read_tables(spark, data_dir, sorted(resources | {"patients"}))
    columns = [LINE_NO, "birthdate", "first_name", "last_name"]
    tables["patients"] = materialize(
        first_per_key(tables["patients"].dropna(subset="id"), ["id"], columns)
    )
    patients = tables["patients"].selectExpr(
        f"id AS {PATIENT_ID}", "first_name || ' ' || last_name AS name"
    )
    records = union_tables(tables, _citation_columns)

    patient_matches, entries = run_concurrently(
        spark,
        [
            lambda: materialize(_match_patients(resource_questions, patients)),
            lambda: materialize(records.select(*_ENTRY_KEYS).distinct()),
        ],
    )
    matched_questions, entry_matches = _match_entries(resource_questions, entries)
    matches = materialize(
        _aggregate_matches(records, patient_matches, entry_matches).join(
            _force_shuffle_join(patients), PATIENT_ID
        )
    )
    negated_questions = matched_questions.where("intent.negated").distinct()
    answers = materialize(
        union_all(
            [
                _build_cited_answers(matches.where("NOT negated")),
                _build_negated_answers(negated_questions, matches, patients),
            ]
        )
    )
    results = union_all(
        [
            answers,
            _explain_unanswered(questions, answers, patient_matches, matched_questions),
        ]
    )
    prompt_ids = _force_shuffle_join(prompts.select("question", "prompt_id"))
    prompt_results = lookup_join(
        results, prompt_ids, ["question"], spread_by=[PATIENT_ID]
    )
    return prompt_results.select(
        "prompt_id",
        "status",
        PATIENT_ID,
        "rank",
        *_ENTRY_KEYS,
        "times",
        "cited_time",
        "cited_line_no",
        "answer",
    )


def _force_shuffle_join(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to ``df`` so that neither side of the join is broadcast.

    Questions and their matches are highly repetitive, so they are far larger in memory than on disk, and Spark's size
    estimate does not account for rows added by ``explode``.
    """
    return df.hint("merge")


def _citation_columns(resource: Resource) -> list[str]:
    columns = {field.name for field in resource.fields}
    item_exprs = {
        "claims_transactions": "notes",
        "patients": "'Birth date'",
        "payer_transitions": "'cover by payer ' || payer",
    }
    detail_exprs = {
        "allergies": "lower(severity1) || ' reaction'",
        "observations": "'value ' || concat_ws(' ', obs_value, units)",
    }
    time_sql = as_timestamp_sql(resource, resource.event_time)
    return [
        f"{item_exprs.get(resource.name, 'description')} AS item",
        f"{'reasondescription' if 'reasondescription' in columns else 'string(NULL)'} AS reason",
        f"{detail_exprs.get(resource.name, 'string(NULL)')} AS detail",
        f"{time_sql if resource.name == 'patients' else f'nullif({time_sql}, {UNKNOWN_TIME_SQL})'} AS event_time",
        f"{as_timestamp_sql(resource, resource.stop_time)} AS stop_time",
    ]


def _match_patients(questions: DataFrame, patients: DataFrame) -> DataFrame:
    """Join patient-specific questions to patients by id or name. Names are not unique, so several may match."""
    identifiers = F.array(
        normalize_text(F.concat(F.lit("patient "), PATIENT_ID)), normalize_text("name")
    )
    patient_keys = patients.select(
        PATIENT_ID, F.explode(F.array_distinct(identifiers)).alias("who")
    ).dropna()
    keyed_questions = questions.withColumn("who", F.col("intent.who"))
    return lookup_join(
        patient_keys,
        _force_shuffle_join(keyed_questions),
        ["who"],
        spread_by=[PATIENT_ID],
    ).drop("who")


def _matches_intent(item: Column, reason: Column) -> Column:
    matches_topic = F.col("intent.topic").isNull() | item.contains(
        F.col("intent.topic")
    )
    return matches_topic & (
        F.col("intent.reason").isNull() | reason.contains(F.col("intent.reason"))
    )


def _match_entries(
    questions: DataFrame, entries: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return questions whose topic or reason matches any entry, and cohort-wide questions with each matching ``entry``.

    A question pattern has a topic or a reason, never both. Each distinct phrase is therefore compared with each
    distinct text only once, regardless of how many questions and entries share them.
    """
    phrase_exprs = [
        "nvl2(intent.topic, 'item', 'reason') AS field",
        "coalesce(intent.topic, intent.reason) AS phrase",
    ]
    phrase_questions = questions.selectExpr("*", *phrase_exprs).dropna(subset="phrase")
    unpivot_expr = F.expr("stack(2, 'item', item, 'reason', reason) AS (field, text)")
    entry_texts = entries.select(
        F.struct(*_ENTRY_KEYS).alias("entry"), RESOURCE, unpivot_expr
    ).dropna(subset="text")
    vocabulary = (
        entry_texts.select(*_TEXT_KEYS)
        .distinct()
        .withColumn("plain", normalize_text("text"))
    )
    candidates = _block_nested_loop_join(
        vocabulary,
        phrase_questions.select(*_PHRASE_KEYS).distinct(),
        ["text"],
        [RESOURCE, "field"],
    )
    phrase_matches = materialize(
        candidates.where("contains(plain, phrase)").select(*_PHRASE_KEYS, "text")
    )

    matched_questions = phrase_questions.join(
        _force_shuffle_join(phrase_matches.select(*_PHRASE_KEYS).distinct()),
        _PHRASE_KEYS,
        "left_semi",
    )
    entry_matches = (
        phrase_questions.where("intent.who IS NULL")
        .join(_force_shuffle_join(phrase_matches), _PHRASE_KEYS)
        .join(_force_shuffle_join(entry_texts), _TEXT_KEYS)
    )
    return materialize(matched_questions.select("question", "intent")), materialize(
        entry_matches.select("question", "intent", "entry")
    )


def _block_nested_loop_join(
    df: DataFrame, questions: DataFrame, hash_columns: list[str], join_keys: list[str]
) -> DataFrame:
    """Join on ``join_keys`` in parallel by hashing ``df`` into blocks and replicating ``questions`` to every block."""
    num_blocks = shuffle_partitions(df.sparkSession)
    replicated_questions = questions.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    )
    salted_df = df.withColumn("block", F.pmod(F.hash(*hash_columns), F.lit(num_blocks)))
    return salted_df.join(
        _force_shuffle_join(replicated_questions), ["block", *join_keys]
    )


def _join_questions(
    records: DataFrame, questions: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Join ``records`` to ``questions``, using a Bloom filter to drop most unmatched records before the shuffle."""
    return lookup_join(
        bloom_filter_rows(records, questions, join_keys),
        _force_shuffle_join(questions),
        join_keys,
    )


def _aggregate_matches(
    records: DataFrame, patient_matches: DataFrame, entry_matches: DataFrame
) -> DataFrame:
    """Return the match count (``times``) and latest matching record (``cited``) per question, patient and entry."""
    patient_records = _join_questions(records, patient_matches, [PATIENT_ID, RESOURCE])
    cohort_records = _join_questions(
        records.withColumn("entry", F.struct(*_ENTRY_KEYS)), entry_matches, ["entry"]
    )
    is_active_sql = "coalesce(event_time <= intent.in_force_at, true) AND coalesce(stop_time > intent.in_force_at, true)"
    return (
        patient_records.where(
            _matches_intent(normalize_text("item"), normalize_text("reason"))
        )
        .unionByName(cohort_records.drop("entry"))
        .where(
            F.expr(is_active_sql)
            & (
                F.col("intent.year").isNull()
                | (utc_year("event_time") == F.col("intent.year"))
            )
        )
        .groupBy(
            "question",
            F.col("intent.negated").alias("negated"),
            PATIENT_ID,
            *_ENTRY_KEYS,
        )
        .agg(
            F.count("*").alias("times"),
            F.max(F.struct("event_time", LINE_NO, "detail")).alias("cited"),
        )
    )


def _build_cited_answers(matches: DataFrame) -> DataFrame:
    # Each patient has one row per entry here, so the window partition size is bounded by the code list.
    latest_first = Window.partitionBy("question", PATIENT_ID).orderBy(
        F.desc("cited"), RESOURCE
    )
    entry_sql = """concat_ws(' ', coalesce(item, 'an entry'), 'for ' || reason, 'is on record',
        IF(times = 1, 'once', times || ' times')) || concat_ws('', ', last on ' || day, ' with ' || cited.detail)"""
    birth_date_sql = "coalesce('born on ' || day, 'no birth date is on record')"
    citation_sql = f"format_string(' [%s, line %d].', {RESOURCE}, cited.{LINE_NO})"
    sentence_sql = (
        f"IF({RESOURCE} = 'patients', {birth_date_sql}, {entry_sql}) || {citation_sql}"
    )
    return matches.withColumn("day", utc_date("cited.event_time")).select(
        "question",
        F.lit("answered").alias("status"),
        PATIENT_ID,
        F.row_number().over(latest_first).alias("rank"),
        *_ENTRY_KEYS,
        "times",
        F.col("cited.event_time").alias("cited_time"),
        F.col(f"cited.{LINE_NO}").alias("cited_line_no"),
        _format_patient_answer(sentence_sql),
    )


def _build_negated_answers(
    negated_questions: DataFrame, matches: DataFrame, patients: DataFrame
) -> DataFrame:
    """Answer each negated question with one row per cohort patient who has no matching record."""
    candidates = _block_nested_loop_join(patients, negated_questions, [PATIENT_ID], [])
    sentence_sql = """concat_ws(' ', 'no', nvl2(intent.in_force_at, 'current', NULL), array_join(intent.resources, ' or '),
        'on record mention', intent.topic, 'in ' || intent.year) || '.'"""
    return candidates.join(
        _force_shuffle_join(matches), ["question", PATIENT_ID], "left_anti"
    ).select(
        "question",
        F.lit("answered").alias("status"),
        PATIENT_ID,
        F.lit(1).alias("rank"),
        F.lit(0).alias("times"),
        _format_patient_answer(sentence_sql),
    )


def _format_patient_answer(sentence_sql: str) -> Column:
    return F.expr(
        f"concat_ws(' ', name, '(' || {PATIENT_ID} || '):', {sentence_sql}) AS answer"
    )


def _explain_unanswered(
    questions: DataFrame,
    answers: DataFrame,
    patient_matches: DataFrame,
    matched_questions: DataFrame,
) -> DataFrame:
    """Return one row per unanswered question, with a status and a message explaining why."""
    unanswered = questions.join(
        _force_shuffle_join(answers.select("question").distinct()),
        "question",
        "left_anti",
    )
    for flag, matches in {
        "fits_patient": patient_matches,
        "fits_entry": matched_questions,
    }.items():
        flagged = matches.selectExpr("question", f"true AS {flag}").distinct()
        unanswered = unanswered.join(_force_shuffle_join(flagged), "question", "left")
    explanation_sql = """CASE WHEN intent IS NULL THEN array('not_understood', 'This question was not understood.')
        WHEN intent.who IS NOT NULL AND fits_patient IS NULL
            THEN array('unknown_patient', 'No listed patient fits "' || intent.who || '".')
        WHEN coalesce(intent.topic, intent.reason) IS NOT NULL AND fits_entry IS NULL
            THEN array('unknown_topic', 'No record at all mentions "' || coalesce(intent.topic, intent.reason) || '".')
        WHEN intent.negated THEN array('nothing_on_record', 'Every listed patient has such a record.')
        ELSE array('nothing_on_record', 'Nothing on record fits this question.') END"""
    return unanswered.selectExpr(
        "question",
        f"({explanation_sql})[0] AS status",
        f"({explanation_sql})[1] AS answer",
    )
