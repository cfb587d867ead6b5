"""DuckDB SQL stating what the chat jobs return."""

_CURRENT = r"""
m AS (SELECT *, CAST(TRY_CAST(last_modified_at AS TIMESTAMPTZ) AS TIMESTAMP) AS seq,
             removed_reason IS NOT NULL OR deleted_at IS NOT NULL AS del
      FROM chat_messages),
ok AS (SELECT * FROM m WHERE channel_id IS NOT NULL AND id IS NOT NULL AND seq IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY channel_id, id
             ORDER BY seq DESC, del DESC, body_content DESC NULLS LAST, fetched_at DESC) AS rn FROM ok),
cur AS (SELECT channel_id, id, team_id, reply_to_id,
               CAST(TRY_CAST(created_at AS TIMESTAMPTZ) AS TIMESTAMP) AS created_at,
               seq AS last_modified_at, from_user_id, from_display_name, message_type, body_content,
               CAST(len(mentions) AS INTEGER) AS mention_count,
               CAST(len(reactions) AS INTEGER) AS reaction_count
        FROM ranked WHERE rn = 1 AND NOT del)
"""

CHAT_MESSAGES_CURRENT = "WITH" + _CURRENT + r"""
SELECT channel_id, id, team_id, reply_to_id, created_at, last_modified_at, from_user_id,
       message_type, body_content, mention_count, reaction_count FROM cur
"""

CHAT_CHANNELS_CURRENT = r"""
WITH l AS (SELECT DISTINCT * FROM chat_channels),
s AS (SELECT max(snapshot_at) AS last FROM l),
p AS (SELECT max(snapshot_at) AS prev FROM l, s WHERE snapshot_at < s.last),
c AS (SELECT l.* FROM l, s WHERE snapshot_at = s.last),
q AS (SELECT l.* FROM l, p WHERE snapshot_at = p.prev)
SELECT COALESCE(c.channel_id, q.channel_id) AS channel_id,
  CASE WHEN q.channel_id IS NULL THEN 'insert' WHEN c.channel_id IS NULL THEN 'delete'
       WHEN c.team_id IS NOT DISTINCT FROM q.team_id AND c.team_name IS NOT DISTINCT FROM q.team_name
        AND c.channel_name IS NOT DISTINCT FROM q.channel_name
        AND c.description IS NOT DISTINCT FROM q.description
        AND c.membership_type IS NOT DISTINCT FROM q.membership_type
        AND c.created_at IS NOT DISTINCT FROM q.created_at
        AND c.is_archived IS NOT DISTINCT FROM q.is_archived THEN 'unchanged'
       ELSE 'update' END AS change,
  CASE WHEN c.channel_id IS NULL THEN q.team_id ELSE c.team_id END AS team_id,
  CASE WHEN c.channel_id IS NULL THEN q.team_name ELSE c.team_name END AS team_name,
  CASE WHEN c.channel_id IS NULL THEN q.channel_name ELSE c.channel_name END AS channel_name,
  CASE WHEN c.channel_id IS NULL THEN q.description ELSE c.description END AS description,
  CASE WHEN c.channel_id IS NULL THEN q.membership_type ELSE c.membership_type END AS membership_type,
  CASE WHEN c.channel_id IS NULL THEN q.is_archived ELSE c.is_archived END AS is_archived
FROM c FULL OUTER JOIN q ON c.channel_id = q.channel_id
"""

CHAT_CHANNELS_HISTORY = r"""
WITH l AS (SELECT DISTINCT channel_id, snapshot_at, team_id, team_name, channel_name, description,
                  membership_type, created_at, is_archived FROM chat_channels),
snaps AS (SELECT snapshot_at, lag(snapshot_at) OVER (ORDER BY snapshot_at) AS prev_listing,
                 lead(snapshot_at) OVER (ORDER BY snapshot_at) AS next_listing
          FROM (SELECT DISTINCT snapshot_at FROM l)),
x AS (SELECT l.*, s.prev_listing, lag(l.snapshot_at) OVER w AS prev_seen,
             lag(team_id) OVER w AS p1, lag(team_name) OVER w AS p2, lag(channel_name) OVER w AS p3,
             lag(description) OVER w AS p4, lag(membership_type) OVER w AS p5,
             lag(created_at) OVER w AS p6, lag(is_archived) OVER w AS p7
      FROM l JOIN snaps s USING (snapshot_at)
      WINDOW w AS (PARTITION BY channel_id ORDER BY l.snapshot_at)),
y AS (SELECT *, CASE WHEN prev_seen IS NULL OR prev_seen IS DISTINCT FROM prev_listing
                  OR p1 IS DISTINCT FROM team_id OR p2 IS DISTINCT FROM team_name
                  OR p3 IS DISTINCT FROM channel_name OR p4 IS DISTINCT FROM description
                  OR p5 IS DISTINCT FROM membership_type OR p6 IS DISTINCT FROM created_at
                  OR p7 IS DISTINCT FROM is_archived THEN 1 ELSE 0 END AS st FROM x),
z AS (SELECT *, sum(st) OVER (PARTITION BY channel_id ORDER BY snapshot_at ROWS UNBOUNDED PRECEDING) AS run
      FROM y),
runs AS (SELECT channel_id, run, min(snapshot_at) AS valid_from, max(snapshot_at) AS last_seen FROM z GROUP BY ALL)
SELECT r.channel_id, r.valid_from, s.next_listing AS valid_to, z.team_id, z.team_name, z.channel_name,
       z.description, z.membership_type, z.is_archived
FROM runs r JOIN z ON z.channel_id = r.channel_id AND z.snapshot_at = r.valid_from
JOIN snaps s ON s.snapshot_at = r.last_seen
"""

CHAT_MESSAGES_WITH_CHANNEL = r"""
WITH l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY channel_id ORDER BY snapshot_at DESC) AS r
                          FROM chat_channels) WHERE r = 1)
SELECT m.id, m.channel_id, m.last_modified_at, l.team_name, l.channel_name, l.membership_type
FROM chat_messages m LEFT JOIN l ON l.channel_id = m.channel_id
"""

CHAT_NESTED_TO_JSON = r"""
SELECT id, channel_id, last_modified_at, CAST(to_json(mentions) AS VARCHAR) AS mentions_json,
       CAST(to_json(reactions) AS VARCHAR) AS reactions_json
FROM chat_messages
"""

HOSTED_CONTENT_BYTES = r"""
SELECT id, channel_id, last_modified_at,
  CASE WHEN regexp_full_match(hosted_content, '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')
         THEN from_base64(hosted_content)
       WHEN regexp_full_match(hosted_content, '([0-9A-Fa-f]{2})*') THEN unhex(hosted_content)
       ELSE encode(hosted_content) END AS content
FROM chat_messages WHERE hosted_content IS NOT NULL
"""

RECENT_MESSAGES = "WITH" + _CURRENT + r"""
SELECT channel_id, id, created_at, from_display_name, substring(body_content, 1, 100) AS preview
FROM cur WHERE created_at IS NOT NULL ORDER BY created_at DESC, channel_id, id LIMIT 10
"""

CHANNEL_ACTIVITY = "WITH" + _CURRENT + r""",
per AS (SELECT channel_id, count(*) AS message_count, max(created_at) AS newest_message,
               min(created_at) AS oldest_message, max(team_id) AS team_id FROM cur GROUP BY 1),
top AS (SELECT * FROM per ORDER BY message_count DESC, channel_id LIMIT 20),
ch AS (SELECT channel_id, arg_max(channel_name, snapshot_at) AS channel_name FROM chat_channels GROUP BY 1),
tm AS (SELECT team_id, arg_max(team_name, snapshot_at) AS team_name FROM chat_channels GROUP BY 1)
SELECT top.channel_id, tm.team_name, ch.channel_name, message_count, newest_message, oldest_message
FROM top LEFT JOIN ch ON ch.channel_id = top.channel_id LEFT JOIN tm ON tm.team_id = top.team_id
"""

BUSIEST_THREADS = "WITH" + _CURRENT + r""",
rep AS (SELECT r.channel_id, r.reply_to_id AS id, count(*) AS reply_count, max(r.created_at) AS latest_reply
        FROM cur r WHERE r.reply_to_id IS NOT NULL
          AND EXISTS (SELECT 1 FROM cur p WHERE p.channel_id = r.channel_id AND p.id = r.reply_to_id
                      AND p.reply_to_id IS NULL)
        GROUP BY 1, 2)
SELECT * FROM rep ORDER BY reply_count DESC, latest_reply DESC NULLS LAST, channel_id, id LIMIT 10
"""
