"""DuckDB SQL stating what the mailbox jobs return."""

MAIL_MESSAGE_CHANGES = r"""
WITH e AS (SELECT mailbox, history_id, 'added' AS change, unnest(messages_added) AS x FROM mail_history
           UNION ALL
           SELECT mailbox, history_id, 'deleted', unnest(messages_deleted) FROM mail_history),
r AS (SELECT mailbox, x.message.id AS message_id, change, history_id, x.message.thread_id AS thread_id,
             row_number() OVER (PARTITION BY mailbox, x.message.id, change
                                ORDER BY history_id, x.message.thread_id NULLS FIRST) AS rn
      FROM e WHERE x.message.id IS NOT NULL)
SELECT mailbox, message_id, change, history_id, thread_id FROM r WHERE rn = 1
"""

MAIL_MESSAGES_CURRENT = r"""
WITH h AS (SELECT DISTINCT * FROM mail_history),
ev AS (
  SELECT mailbox, x.message.id AS mid, history_id, 0 AS kind, x.message.thread_id AS tid,
         x.message.label_ids AS lids, NULL AS label
  FROM (SELECT mailbox, history_id, unnest(messages_added) AS x FROM h)
  UNION ALL
  SELECT mailbox, x.message.id, history_id, 3, x.message.thread_id, NULL, NULL
  FROM (SELECT mailbox, history_id, unnest(messages_deleted) AS x FROM h)
  UNION ALL
  SELECT mailbox, mid, history_id, 1, NULL, NULL, unnest(lids)
  FROM (SELECT mailbox, history_id, x.message.id AS mid, x.label_ids AS lids
        FROM (SELECT mailbox, history_id, unnest(labels_added) AS x FROM h))
  UNION ALL
  SELECT mailbox, mid, history_id, 2, NULL, NULL, unnest(lids)
  FROM (SELECT mailbox, history_id, x.message.id AS mid, x.label_ids AS lids
        FROM (SELECT mailbox, history_id, unnest(labels_removed) AS x FROM h))),
ev2 AS (SELECT * FROM ev WHERE mid IS NOT NULL),
last_ad AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY mailbox, mid
              ORDER BY history_id DESC, kind DESC, tid DESC NULLS LAST) AS r
            FROM ev2 WHERE kind IN (0, 3)) WHERE r = 1),
live AS (SELECT mailbox, mid, tid, lids, history_id AS add_at FROM last_ad WHERE kind = 0),
ops AS (SELECT e.mailbox, e.mid, e.label, arg_max(e.kind, e.history_id * 10 + e.kind) AS k
        FROM ev2 e JOIN live l ON e.mailbox = l.mailbox AND e.mid = l.mid
        WHERE e.kind IN (1, 2) AND e.history_id >= l.add_at GROUP BY ALL),
init AS (SELECT mailbox, mid, unnest(lids) AS label FROM live),
labels AS (SELECT COALESCE(i.mailbox, o.mailbox) AS mailbox, COALESCE(i.mid, o.mid) AS mid,
                  COALESCE(i.label, o.label) AS label
           FROM init i FULL OUTER JOIN ops o ON i.mailbox = o.mailbox AND i.mid = o.mid AND i.label = o.label
           WHERE CASE WHEN o.k IS NOT NULL THEN o.k = 1 ELSE true END),
sets AS (SELECT mailbox, mid, list_sort(list_distinct(list(label))) AS lab FROM labels
         WHERE label IS NOT NULL GROUP BY ALL),
lh AS (SELECT mailbox, mid, max(history_id) AS m FROM ev2 GROUP BY ALL)
SELECT l.mailbox, l.mid AS message_id, l.tid AS thread_id, lh.m AS last_history_id,
       COALESCE(s.lab, []) AS label_ids
FROM live l JOIN lh ON lh.mailbox = l.mailbox AND lh.mid = l.mid
LEFT JOIN sets s ON s.mailbox = l.mailbox AND s.mid = l.mid
"""

MAIL_LOG_STREAM = """
SELECT DISTINCT mailbox, history_id, list_transform(messages_added, lambda m: m.message.id) AS added_ids,
  list_transform(messages_deleted, lambda m: m.message.id) AS deleted_ids, fetched_at, 'mail_history' AS source
FROM mail_history
"""

MAIL_THREADS_CURRENT = f"""
WITH live AS ({MAIL_MESSAGES_CURRENT}),
adds AS (SELECT mailbox, history_id, unnest(messages_added).message AS m FROM mail_history),
belongs AS (SELECT mailbox, m.id AS message_id, m.thread_id AS thread_id FROM adds WHERE m.id IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY mailbox, m.id ORDER BY history_id DESC, m.thread_id DESC NULLS LAST) = 1),
records AS (
  SELECT mailbox, history_id, m.id AS message_id FROM adds
  UNION ALL SELECT mailbox, history_id, unnest(messages_deleted).message.id FROM mail_history
  UNION ALL SELECT mailbox, history_id, c.message.id FROM (
    SELECT mailbox, history_id, unnest(labels_added || labels_removed) AS c FROM mail_history) WHERE len(c.label_ids) > 0),
latest AS (SELECT mailbox, thread_id, max(history_id) AS last_history_id
           FROM belongs JOIN records USING (mailbox, message_id) GROUP BY ALL)
SELECT mailbox, thread_id, count(*) AS message_count,
  count(*) FILTER (list_contains(label_ids, 'UNREAD')) AS unread_count,
  list_sort(list_distinct(flatten(list(label_ids)))) AS label_ids, any_value(latest.last_history_id) AS last_history_id
FROM live JOIN latest USING (mailbox, thread_id) GROUP BY mailbox, thread_id
"""

MAIL_CURSOR_REPLAY = r"""
WITH c AS (SELECT mailbox, COALESCE(max(history_id) FILTER (WHERE fetched_at < TIMESTAMP '2024-02-15'), 0) AS cur
           FROM mail_history GROUP BY 1),
t AS (SELECT DISTINCT h.mailbox, h.history_id, CAST(len(messages_added) AS INTEGER) AS added_count,
             CAST(len(messages_deleted) AS INTEGER) AS deleted_count
      FROM mail_history h JOIN c ON c.mailbox = h.mailbox WHERE h.history_id > c.cur)
SELECT *, max(history_id) OVER (PARTITION BY mailbox) AS next_cursor FROM t
"""
