-- Lower-cased text of each distinct post with characters <= U+0020 trimmed from both ends.
select post_id,
       regexp_replace(lower(coalesce(content, '')), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') as text
from (select post_id, arg_min_null(content, received_at) as content from feed_posts group by post_id)
