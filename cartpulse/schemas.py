"""Explicit schemas for the shop's feeds. Schema inference is not used."""

from collections.abc import Iterable

# Business fields for each record type. All of them arrive as strings.
LAUNCH_FIELDS = ("mid", "uid", "appid", "area", "os", "ch", "log_type", "vs")
ACTION_FIELDS = (
    "mid",
    "uid",
    "appid",
    "area",
    "os",
    "ch",
    "log_type",
    "evid",
    "pgid",
    "npgid",
    "itemid",
)
ORDER_FIELDS = (
    "id",
    "province_id",
    "consignee",
    "order_comment",
    "consignee_tel",
    "order_status",
    "payment_way",
    "user_id",
    "img_url",
    "total_amount",
    "expire_time",
    "delivery_address",
    "create_time",
    "operate_time",
    "tracking_no",
    "parent_order_id",
    "out_trade_no",
    "trade_body",
)
LINE_FIELDS = (
    "id",
    "order_id",
    "sku_name",
    "sku_id",
    "order_price",
    "img_url",
    "sku_num",
)
USER_FIELDS = ("id", "login_name", "user_level", "birthday", "gender")

# Action types (`evid`) used in business rules.
VIEW = "clickItem"
CART = "addCart"
COUPON = "coupon"

LAUNCH_TOPIC = "startup"
ACTION_TOPIC = "event"
ORDER_TOPIC = "order"
LINE_TOPIC = "order_detail"
USER_TOPIC = "user"

# A message's position in its feed. `row_index` distinguishes messages from the same CDC entry.
POSITION = ("seq", "row_index")
POSITION_COLUMNS = "seq BIGINT, row_index INT"


def string_columns_ddl(names: Iterable[str]) -> str:
    """Return DDL declaring each name as a STRING column."""
    return ", ".join(f"{name} STRING" for name in names)


def _record_table_ddl(fields: Iterable[str]) -> str:
    return f"seq BIGINT, {string_columns_ddl(fields)}, ts BIGINT, arrived_at TIMESTAMP"


_ROW_IMAGE_TYPE = "ARRAY<STRUCT<col_name: STRING, col_value: STRING>>"

MESSAGE_SCHEMA = f"{POSITION_COLUMNS}, sent_at TIMESTAMP, payload STRING, topic STRING"

RECORD_TABLES = {
    "startup_log": _record_table_ddl(LAUNCH_FIELDS),
    "event_log": _record_table_ddl(ACTION_FIELDS),
    "order_info": _record_table_ddl(ORDER_FIELDS),
    "order_detail": _record_table_ddl(LINE_FIELDS),
    "user_info": _record_table_ddl(USER_FIELDS),
}

TABLES = {
    **RECORD_TABLES,
    "log_requests": "request_id BIGINT, received_at TIMESTAMP, log_string STRING",
    "change_entries": (
        "seq BIGINT, ts BIGINT, entry_type STRING, db_name STRING, table_name STRING, op STRING, "
        f"row_data ARRAY<STRUCT<before_cols: {_ROW_IMAGE_TYPE}, after_cols: {_ROW_IMAGE_TYPE}>>"
    ),
    "topic_messages": MESSAGE_SCHEMA,
    "search_requests": (
        "search_id BIGINT, sale_date DATE, keyword STRING, start_page INT, page_size INT"
    ),
    "search_words": "word_id BIGINT, word STRING",
    "device_reviews": "review_id BIGINT, mid STRING, reviewed_at TIMESTAMP, abusive INT",
}
