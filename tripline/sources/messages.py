"""Schemas and parsers for the six event topics.

Parsers accept batch or streaming topic records and retain malformed ones: a payload that is not a
JSON object gets ``is_object`` false and null fields, so it cannot trigger an alert or fail a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import BooleanType, DataType, StringType, StructField, StructType

from tripline import config
from tripline.functions.payloads import JSON_VALUE, json_boolean, with_json_fields
from tripline.functions.times import parse_iso_timestamp


def message_schema(*field_names: str, **type_overrides: DataType) -> StructType:
    """Build a schema from field names, using ``StringType`` unless a type override is given."""
    return StructType(
        [
            StructField(name, type_overrides.get(name, StringType()))
            for name in field_names
        ]
    )


# Field names match the producers' payloads.
_HEADER_FIELDS = ("EventCode", "timestamp", "event_type")
LOGIN_SCHEMA = message_schema(
    *_HEADER_FIELDS,
    "ComputerName",
    "src_ip",
    "geo",
    "success",
    "LogonType",
    success=BooleanType(),
)
PROCESS_SCHEMA = message_schema(
    *_HEADER_FIELDS,
    "ComputerName",
    "NewProcessName",
    "ProcessCreator",
    "ProcessCommandLine",
)
PRIVILEGE_SCHEMA = message_schema(
    *_HEADER_FIELDS, "ComputerName", "AccountName", "Privilege", AccountName=JSON_VALUE
)
ACCOUNT_SCHEMA = message_schema(
    *_HEADER_FIELDS, "ComputerName", "new_account_name", "Privileges"
)
INSTALL_SCHEMA = message_schema(
    *_HEADER_FIELDS, "Security ID", "AccountName", "ServiceName"
)
REGISTRY_SCHEMA = message_schema(
    "EventCode", "event_type", "Account Name", "Object Name", "Operation Type"
)

TOPIC_SCHEMAS = {
    config.LOGIN_TOPIC: LOGIN_SCHEMA,
    config.PROCESS_TOPIC: PROCESS_SCHEMA,
    config.PRIVILEGE_TOPIC: PRIVILEGE_SCHEMA,
    config.ACCOUNT_TOPIC: ACCOUNT_SCHEMA,
    config.INSTALL_TOPIC: INSTALL_SCHEMA,
    config.REGISTRY_TOPIC: REGISTRY_SCHEMA,
}


def combined_schema(*topics: str) -> StructType:
    """Merge the schemas of several topics so a mixed stream can be parsed in a single pass."""
    fields: dict[str, StructField] = {}
    for topic in topics:
        for field in TOPIC_SCHEMAS[topic]:
            if field.name not in fields or field.dataType == JSON_VALUE:
                fields[field.name] = field
    return StructType(list(fields.values()))


def parse_messages(records: DataFrame, schema: StructType) -> DataFrame:
    """Add ``is_object`` and one column per field of ``schema`` to topic records.

    String fields hold JSON strings as is and other values as JSON text. Boolean fields are null
    unless the value is a JSON boolean. An invalid field does not affect the others.
    """
    typed_fields = [field.name for field in schema if field.dataType != StringType()]
    boolean_columns = {
        field.name: json_boolean(col(field.name))
        for field in schema
        if field.dataType == BooleanType()
    }
    return with_json_fields(
        records, col("payload"), schema.names, typed_fields
    ).withColumns(boolean_columns)


def with_event_time(messages: DataFrame) -> DataFrame:
    """Add ``event_time``, parsed from the producer's ``timestamp``; null if parsing fails."""
    return messages.withColumn("event_time", parse_iso_timestamp(col("timestamp")))


def parse_topic(
    records: DataFrame, topic: str, schema: StructType | None = None
) -> DataFrame:
    """Parse one topic's messages and event time, using ``schema`` or the topic's declared schema."""
    schema = schema or TOPIC_SCHEMAS[topic]
    messages = parse_messages(records.filter(col("topic") == topic), schema)
    return with_event_time(messages) if "timestamp" in schema.names else messages


def parse_logins(records: DataFrame, mentioning: str | None = None) -> DataFrame:
    """Parse logon, failed logon and logoff events.

    Pass ``mentioning`` to prefilter payloads by a number or word, such as ``false``. Payloads that
    contain neither that substring nor a Unicode escape that could encode it are dropped unparsed.
    """
    if mentioning is not None:
        records = records.filter(
            col("payload").contains(mentioning) | col("payload").contains("\\u00")
        )
    return parse_topic(records, config.LOGIN_TOPIC)


def parse_processes(records: DataFrame) -> DataFrame:
    """Parse process creation events."""
    return parse_topic(records, config.PROCESS_TOPIC)


def parse_privileges(
    records: DataFrame, topic: str = config.PRIVILEGE_TOPIC
) -> DataFrame:
    """Parse privilege assignments. ``AccountName`` is a ``JSON_VALUE``: producers send an array or a string."""
    return parse_topic(records, topic, PRIVILEGE_SCHEMA)
