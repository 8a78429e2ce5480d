-- Feed rows whose repost flag is false or missing.
select * from feed_posts where not coalesce(is_repost, false)
