"""Extract fields from request messages parsed as an array of variants."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import size, struct, transform, when

from calltrail.functions.common import eval_once, last_element, null_to_empty
from calltrail.functions.json_values import get_entry, is_string, is_truthy, text_of
from calltrail.schema import PREVIEW_LENGTH


def content_blocks(message: Column) -> Column:
    """Return a message's content blocks, or null if its content is not a list."""
    return get_entry(message, "content", "array<variant>")


def message_text(message: Column) -> Column:
    """Return a message's string content or the `text` of its last text block, or null if absent.

    The result is a variant because clients can send values of any type in that field.
    """

    def extract_text(blocks: Column) -> Column:
        text_blocks = F.filter(
            blocks, lambda block: get_entry(block, "type", "string") == "text"
        )
        content = get_entry(message, "content")
        return when(
            blocks.isNotNull(), get_entry(last_element(text_blocks), "text")
        ).when(is_string(content), content)

    return eval_once(content_blocks(message), extract_text)


def conversation_summary(messages: Column) -> Column:
    """Return a struct of `message_count` and `user_message_preview` (the last user text).

    User turns without text, such as tool results, are skipped. The request is treated as
    invalid (0 and '') if `messages` is not a list or the last user text is not a string.
    """
    user_messages = F.filter(
        messages, lambda message: get_entry(message, "role", "string") == "user"
    )
    last_text = last_element(
        F.filter(transform(user_messages, message_text), is_truthy)
    )

    def build_summary(text: Column) -> Column:
        is_valid = messages.isNotNull() & (text.isNull() | is_string(text))
        return struct(
            when(is_valid, size(messages)).otherwise(0).alias("message_count"),
            null_to_empty(text_of(text))
            .substr(1, PREVIEW_LENGTH)
            .alias("user_message_preview"),
        )

    return eval_once(last_text, build_summary)
