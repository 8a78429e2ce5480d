-- Feed rows whose raw text does not start with 'RT' (null text counts as empty).
select * from feed_posts where not starts_with(coalesce(content, ''), 'RT')
