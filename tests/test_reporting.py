"""Topic health against a plain loop over made-up messages, and order facts written twice."""

from __future__ import annotations

import os
import random
import tempfile

from pyspark.sql import functions as F

from tributary.plans import reporting

DAY = 86_400_000


def _messages():
    """Made-up CSV messages over three days with skipped offsets, repeats, late events and deliberately broken ones."""
    rng = random.Random(11)
    rows, offset = [], {0: 0, 1: 7}
    for i in range(300):
        part = rng.randrange(2)
        offset[part] += rng.choice([1, 1, 1, 4])
        at = DAY + i * 800_000
        event = f"{at - rng.choice([5, 900, 70_000_000])},{rng.randrange(3)},1,view"
        text = rng.choice([event, event, "broken", rows[-1][4] if rows else event])
        rows.append((rng.choice(["a", "b"]), part, offset[part], at, text))
    return rows


def test_topic_health_equals_a_plain_loop(spark, monkeypatch):
    monkeypatch.setattr(reporting, "_OFFSETS_PER_CHUNK", 10)
    root, rows = tempfile.mkdtemp(prefix="tributary-health-"), _messages()
    records = spark.createDataFrame(rows, "topic string, partition int, offset long, at long, text string")
    records = records.select("topic", "partition", "offset", F.timestamp_millis("at").alias("timestamp"), F.encode("text", "UTF-8").alias("value"))
    records.write.parquet(f"{root}/action_messages.parquet")

    expected, seen, last = {}, set(), {}
    for topic, part, offset, at, text in rows:
        cell = expected.setdefault((topic, at // DAY), [0, 0, 0, 0, []])
        cell[0] += 1
        cell[3] += offset - last.get((topic, part), offset - 1) - 1
        last[topic, part] = offset
        if text == "broken":
            cell[1] += 1
            continue
        cell[2] += (topic, text) in seen
        seen.add((topic, text))
        cell[4].append(at - int(text.split(",")[0]))

    def reaching(delays, percent):
        return min((d for d in delays if 100 * sum(x <= d for x in delays) >= percent * len(delays)), default=None)

    found = {(r.topic, (r.day.toordinal() - 719_163)): tuple(r)[2:] for r in reporting.topic_daily_health(spark, root).collect()}
    assert found == {k: (*c[:4], reaching(c[4], 50), reaching(c[4], 99)) for k, c in expected.items()}


def test_writing_order_facts_again_changes_nothing(spark, data_dir):
    root = tempfile.mkdtemp(prefix="tributary-facts-")
    base = os.path.join(data_dir, "sf0.001")
    runs = [sorted(map(str, reporting.order_line_facts(spark, base, root=root).collect())) for _ in range(2)]
    assert runs[0] == runs[1] and runs[0]
