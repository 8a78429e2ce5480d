-- Whole hours since the epoch of each distinct post's creation time.
select post_id, created_at, floor(epoch_ms(created_at) / 3600000)::bigint as hour
from (select post_id, arg_min_null(created_at, received_at) as created_at from feed_posts group by post_id)
