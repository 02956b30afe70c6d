from riskloom.llm import chat

SCHEMA = "conv_id long, message int, seq int, kind string, role string, text string"


def test_events_fold_and_texts_come_back(spark):
    # a made-up log; the texts hold control strings and their escaped forms
    log = [(1, 1, 0, "delta", "user", "Hel"), (1, 1, 1, "delta", "user", "lo</s>"), (1, 1, 5, "edit", "user", "<s>Hi<\\m>"),
           (1, 2, 2, "delta", "assistant", "draft"), (1, 2, 3, "regenerate", "assistant", None),
           (1, 2, 6, "delta", "assistant", "<\\\\/s> b"), (1, 2, 4, "delta", "assistant", "a<"),
           (2, 1, 0, None, None, None)]
    events = spark.createDataFrame(log, SCHEMA).repartition(3)
    rows = {r["conv_id"]: r for r in chat.format_conversations(chat.rebuild_messages(events))
            .select("conv_id", "formatted", "segments", chat.read_turns("formatted").alias("turns")).collect()}
    assert [tuple(t) for t in rows[1]["turns"]] == [("user", "<s>Hi<\\m>"), ("assistant", "a<<\\\\/s> b")]
    assert [tuple(t) for t in rows[2]["turns"]] == [("", "")]
    assert rows[1]["formatted"].count("</s>") == 2
    assert [s["loss"] for s in rows[1]["segments"]] == [False, False, False, False, True, False]


def test_empty_log(spark):
    assert chat.conversation_digests(spark.createDataFrame([], SCHEMA)).count() == 0
