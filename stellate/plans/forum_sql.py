"""Reference SQL (DuckDB dialect) for the forum jobs, over views named like the raw tables."""


def current_post_votes_cte(name: str = "cur_pv", votes: str = "votes", members: str = "members") -> str:
    """Valid post-vote requests (each vote_id once) and the latest per (member, post)."""
    return f"""
{name}_req AS (
  SELECT DISTINCT vote_id, member_id, post_id, value, voted_at, received_at FROM {votes}
  WHERE seq IS NULL AND value IN (1, -1)
    AND member_id IN (SELECT member_id FROM {members}) AND post_id IN (SELECT post_id FROM posts)
), {name} AS (
  SELECT member_id, post_id, value, voted_at, vote_id FROM {name}_req
  QUALIFY row_number() OVER (PARTITION BY member_id, post_id ORDER BY voted_at DESC, vote_id DESC) = 1
)"""


def current_comment_votes_cte(name: str = "cur_cv", votes: str = "votes", members: str = "members") -> str:
    return f"""
{name}_req AS (
  SELECT DISTINCT v.vote_id, v.member_id, v.post_id, v.seq, v.value, v.voted_at FROM {votes} v
  WHERE v.seq IS NOT NULL AND v.value IN (1, -1) AND v.member_id IN (SELECT member_id FROM {members})
    AND EXISTS (SELECT 1 FROM comments c WHERE c.post_id = v.post_id AND c.seq = v.seq)
), {name} AS (
  SELECT member_id, post_id, seq, value, voted_at, vote_id FROM {name}_req
  QUALIFY row_number() OVER (PARTITION BY member_id, post_id, seq ORDER BY voted_at DESC, vote_id DESC) = 1
)"""


DEDUP_COMMENTS_CTE = """
dc AS (
  SELECT post_id, seq, member_id, content, created_at, score, depth FROM (SELECT DISTINCT * FROM comments)
  QUALIFY row_number() OVER (PARTITION BY post_id, seq
                             ORDER BY created_at DESC, content DESC NULLS LAST, member_id DESC NULLS LAST,
                                      score DESC NULLS LAST, depth DESC NULLS LAST) = 1
)"""

APPLY_POST_VOTES_SQL = f"WITH {current_post_votes_cte()} SELECT * FROM cur_pv"
APPLY_COMMENT_VOTES_SQL = f"WITH {current_comment_votes_cte()} SELECT * FROM cur_cv"
MERGE_VOTE_BATCH_SQL = APPLY_POST_VOTES_SQL

REFRESH_POST_SCORES_SQL = f"""
WITH {current_post_votes_cte()}, s AS (SELECT post_id, CAST(sum(value) AS INT) AS sc FROM cur_pv GROUP BY post_id)
SELECT p.post_id, CASE WHEN s.post_id IS NOT NULL THEN s.sc ELSE p.score END AS score, s.post_id IS NOT NULL AS touched
FROM posts p LEFT JOIN s ON s.post_id = p.post_id
"""

REFRESH_COMMENT_SCORES_SQL = f"""
WITH {current_comment_votes_cte()},
s AS (SELECT post_id, seq, CAST(sum(value) AS INT) AS sc FROM cur_cv GROUP BY post_id, seq),
k AS (SELECT post_id, seq, max(score) AS score FROM comments GROUP BY post_id, seq)
SELECT k.post_id, k.seq, CASE WHEN s.post_id IS NOT NULL THEN s.sc ELSE k.score END AS score, s.post_id IS NOT NULL AS touched
FROM k LEFT JOIN s ON s.post_id = k.post_id AND s.seq = k.seq
"""

STREAM_POST_SCORES_SQL = f"SELECT post_id, score FROM ({REFRESH_POST_SCORES_SQL}) WHERE touched"
STREAM_COMMENT_SCORES_SQL = f"SELECT post_id, seq, score FROM ({REFRESH_COMMENT_SCORES_SQL}) WHERE touched"

POST_COUNT_SQL = """
SELECT m.member_id, (SELECT count(*) FROM posts p WHERE p.member_id = m.member_id) AS post_count FROM members m
"""

AVG_POST_SCORE_SQL = """
SELECT c.community_id, (SELECT avg(CAST(p.score AS DOUBLE)) FROM posts p WHERE p.community_id = c.community_id) AS avg_score
FROM communities c
"""

PURGE_OLD_POSTS_SQL = """
WITH d AS (SELECT post_id FROM posts WHERE created_at < TIMESTAMP '2024-04-01 00:00:00')
SELECT 'posts' AS table_name, count(*) FILTER (WHERE post_id IN (SELECT post_id FROM d)) AS deleted_rows,
       count(*) FILTER (WHERE post_id NOT IN (SELECT post_id FROM d)) AS remaining_rows FROM posts
UNION ALL
SELECT 'comments', count(*) FILTER (WHERE post_id IN (SELECT post_id FROM d)),
       count(*) FILTER (WHERE post_id NOT IN (SELECT post_id FROM d)) FROM comments
UNION ALL
SELECT 'votes', count(*) FILTER (WHERE post_id IN (SELECT post_id FROM d)),
       count(*) FILTER (WHERE post_id NOT IN (SELECT post_id FROM d)) FROM votes
"""

_REQUESTED = """
req AS (
  SELECT m.member_id,
         (SELECT count(*) FROM posts p WHERE p.member_id = m.member_id) AS blocking_posts,
         (SELECT count(*) FROM comments c WHERE c.member_id = m.member_id) AS blocking_comments
  FROM (SELECT DISTINCT member_id FROM members WHERE lower(trim(status)) = 'deleted') m
)"""

DELETE_MEMBERS_RESTRICT_SQL = f"""
WITH {_REQUESTED}
SELECT member_id, blocking_posts, blocking_comments, blocking_posts > 0 OR blocking_comments > 0 AS blocked FROM req
"""

PURGE_MEMBERS_SQL = f"""
WITH {_REQUESTED},
doomed AS (SELECT member_id FROM req WHERE blocking_posts = 0 AND blocking_comments = 0),
kept_members AS (SELECT * FROM members WHERE member_id NOT IN (SELECT member_id FROM doomed)),
kept_votes AS (SELECT * FROM votes WHERE member_id NOT IN (SELECT member_id FROM doomed)),
{current_post_votes_cte("before")},
{current_post_votes_cte("after", "kept_votes", "kept_members")},
affected AS (SELECT DISTINCT post_id FROM before WHERE member_id IN (SELECT member_id FROM doomed))
SELECT a.post_id, CAST(coalesce((SELECT sum(value) FROM after x WHERE x.post_id = a.post_id), 0) AS INT) AS score
FROM affected a
"""

DELETE_ORPHAN_FLAIRS_SQL = """
WITH doomed AS (SELECT flair_id FROM flairs WHERE community_id NOT IN (SELECT community_id FROM communities))
SELECT post_id, CASE WHEN flair_id IN (SELECT flair_id FROM doomed) THEN NULL ELSE flair_id END AS flair_id,
       coalesce(flair_id IN (SELECT flair_id FROM doomed), false) AS cleared
FROM posts
"""

DEDUPE_COMMENTS_SQL = f"WITH {DEDUP_COMMENTS_CTE} SELECT * FROM dc"

TABLE_COUNTS_SQL = """
SELECT (SELECT count(*) FROM members) AS members, (SELECT count(*) FROM communities) AS communities,
       (SELECT count(*) FROM flairs) AS flairs, (SELECT count(*) FROM posts) AS posts,
       (SELECT count(*) FROM comments) AS comments, (SELECT count(*) FROM votes) AS votes
"""

REFRESH_SCORES_INCREMENTAL_SQL = f"""
WITH {current_post_votes_cte()},
touched AS (SELECT DISTINCT post_id FROM cur_pv_req WHERE received_at >= TIMESTAMP '2025-07-01 00:00:00')
SELECT t.post_id, CAST(sum(c.value) AS INT) AS score FROM touched t JOIN cur_pv c ON c.post_id = t.post_id GROUP BY t.post_id
"""

POST_DAILY_ACTIVITY_SQL = f"""
WITH {current_post_votes_cte()}, {DEDUP_COMMENTS_CTE},
ev AS (
  SELECT post_id, CAST(created_at AS DATE) AS d, 1 AS c, 0 AS v, 0 AS val FROM dc
  UNION ALL SELECT post_id, CAST(voted_at AS DATE), 0, 1, value FROM cur_pv
)
SELECT post_id, d AS activity_date, sum(c) AS comments, sum(v) AS votes, sum(val) AS net_votes
FROM ev WHERE post_id IN (SELECT post_id FROM posts) GROUP BY post_id, d
"""

INGEST_VOTE_STREAM_SQL = """
SELECT DISTINCT v.* FROM votes v
WHERE v.value IN (1, -1) AND v.member_id IN (SELECT member_id FROM members) AND v.post_id IN (SELECT post_id FROM posts)
  AND (v.seq IS NULL OR EXISTS (SELECT 1 FROM comments c WHERE c.post_id = v.post_id AND c.seq = v.seq))
"""

ADD_POST_SQL = """
WITH ok AS (
  SELECT * FROM posts WHERE member_id IN (SELECT member_id FROM members)
    AND community_id IN (SELECT community_id FROM communities)
)
SELECT post_id AS request_id, (SELECT max(post_id) FROM posts) + row_number() OVER (ORDER BY post_id) AS post_id,
       member_id, community_id, CAST(NULL AS BIGINT) AS flair_id, substr(title, 1, 255) AS title, content,
       'text' AS type, TIMESTAMP '2025-06-01 12:00:00' AS created_at, 0 AS score
FROM ok
"""


def _fk(child: str, col: str, parent: str, pcol: str, key: str) -> str:
    return (f"SELECT '{child}', 'foreign_key', '{col}', CAST({key} AS VARCHAR) FROM {child} "
            f"WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pcol} FROM {parent})")


def _len(table: str, col: str, limit: int, key: str) -> str:
    return f"SELECT '{table}', 'length', '{col}', CAST({key} AS VARCHAR) FROM {table} WHERE length({col}) > {limit}"


VALIDATE_FORUM_TABLES_SQL = "SELECT DISTINCT * FROM (\n" + "\nUNION ALL ".join([
    "SELECT 'members' AS table_name, 'length' AS rule, 'username' AS column_name, CAST(member_id AS VARCHAR) AS row_key "
    "FROM members WHERE length(username) > 50",
    _len("members", "email", 100, "member_id"), _len("members", "status", 20, "member_id"),
    _len("communities", "name", 50, "community_id"), _len("communities", "description", 255, "community_id"),
    _len("flairs", "text", 50, "flair_id"), _len("flairs", "color", 20, "flair_id"),
    _len("posts", "title", 255, "post_id"), _len("posts", "type", 20, "post_id"),
    "SELECT 'members', 'unique', 'username', CAST(m.member_id AS VARCHAR) FROM members m WHERE EXISTS "
    "(SELECT 1 FROM members o WHERE lower(rtrim(o.username)) = lower(rtrim(m.username)) AND o.member_id <> m.member_id)",
    "SELECT 'communities', 'unique', 'name', CAST(c.community_id AS VARCHAR) FROM communities c WHERE EXISTS "
    "(SELECT 1 FROM communities o WHERE lower(rtrim(o.name)) = lower(rtrim(c.name)) AND o.community_id <> c.community_id)",
    "SELECT 'comments', 'primary_key', 'post_id|seq', CAST(post_id AS VARCHAR) || '|' || CAST(seq AS VARCHAR) "
    "FROM (SELECT DISTINCT * FROM comments) GROUP BY post_id, seq HAVING count(*) > 1",
    "SELECT 'votes', 'check', 'value', CAST(vote_id AS VARCHAR) FROM votes WHERE value IS NOT NULL AND value NOT IN (1, -1)",
    _fk("posts", "member_id", "members", "member_id", "post_id"),
    _fk("posts", "community_id", "communities", "community_id", "post_id"),
    _fk("posts", "flair_id", "flairs", "flair_id", "post_id"),
    _fk("flairs", "community_id", "communities", "community_id", "flair_id"),
    _fk("comments", "post_id", "posts", "post_id", "CAST(post_id AS VARCHAR) || '|' || CAST(seq AS VARCHAR)"),
    _fk("comments", "member_id", "members", "member_id", "CAST(post_id AS VARCHAR) || '|' || CAST(seq AS VARCHAR)"),
    _fk("votes", "member_id", "members", "member_id", "vote_id"),
    _fk("votes", "post_id", "posts", "post_id", "vote_id"),
    "SELECT 'votes', 'foreign_key', 'post_id|seq', CAST(v.vote_id AS VARCHAR) FROM votes v WHERE v.seq IS NOT NULL "
    "AND NOT EXISTS (SELECT 1 FROM comments c WHERE c.post_id = v.post_id AND c.seq = v.seq)",
]) + "\n)"


REFRESH_SUBSCRIBER_COUNTS_SQL = """
WITH n AS (SELECT community_id, count(DISTINCT member_id) AS n FROM subscriptions SEMI JOIN members USING (member_id) GROUP BY ALL)
SELECT community_id, coalesce(n, 0) AS subscribers_count, subscribers_count IS DISTINCT FROM coalesce(n, 0) AS changed
FROM communities LEFT JOIN n USING (community_id)
"""

MEMBER_FEED_SQL = """
SELECT member_id, row_number() OVER (PARTITION BY member_id ORDER BY created_at DESC, post_id DESC) AS rank,
       post_id, community_id, title, created_at
FROM (SELECT DISTINCT member_id, community_id FROM subscriptions SEMI JOIN members USING (member_id))
JOIN (SELECT post_id, community_id, title, created_at FROM posts) USING (community_id)
QUALIFY rank <= 10
"""

# Every day's score is summed anew from the votes that stood at its end.
POST_SCORE_HISTORY_SQL = """
WITH req AS (
  SELECT DISTINCT vote_id, member_id, post_id, value, voted_at, CAST(voted_at AS DATE) AS day FROM votes
  SEMI JOIN members USING (member_id) SEMI JOIN posts USING (post_id) WHERE seq IS NULL AND value IN (1, -1)
), standing AS (
  SELECT d.post_id, d.day, r.member_id, arg_max(r.value, (r.voted_at, r.vote_id)) AS value
  FROM (SELECT DISTINCT post_id, day FROM req) d JOIN req r ON r.post_id = d.post_id AND r.day <= d.day GROUP BY ALL
), daily AS (SELECT post_id, day AS score_date, sum(value) AS score FROM standing GROUP BY ALL)
SELECT *, score - lag(score, 1, 0) OVER (PARTITION BY post_id ORDER BY score_date) AS change FROM daily
"""

PURGE_COMMUNITIES_SQL = """
WITH asked AS (
  SELECT DISTINCT community_id FROM removals SEMI JOIN communities USING (community_id) WHERE flair_id IS NULL
), counted AS (
  SELECT community_id, (SELECT count(*) FROM flairs f WHERE f.community_id = a.community_id
                        AND f.flair_id NOT IN (SELECT flair_id FROM removals WHERE flair_id IS NOT NULL)) AS blocking_flairs FROM asked a
), gone AS (SELECT DISTINCT post_id, community_id FROM posts)
SELECT community_id, blocking_flairs, blocking_flairs = 0 AS deleted,
  CASE WHEN deleted THEN (SELECT count(*) FROM subscriptions s WHERE s.community_id = c.community_id) ELSE 0 END AS deleted_subscriptions,
  CASE WHEN deleted THEN (SELECT count(*) FROM posts p WHERE p.community_id = c.community_id) ELSE 0 END AS deleted_posts,
  CASE WHEN deleted THEN (SELECT count(*) FROM comments JOIN gone g USING (post_id) WHERE g.community_id = c.community_id) ELSE 0 END AS deleted_comments,
  CASE WHEN deleted THEN (SELECT count(*) FROM votes JOIN gone g USING (post_id) WHERE g.community_id = c.community_id) ELSE 0 END AS deleted_votes
FROM counted c
"""
