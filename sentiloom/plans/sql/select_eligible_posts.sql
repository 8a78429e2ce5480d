-- Feed rows the classifier sees: English tag, no repost flag, no 'RT' prefix.
select * from feed_posts
where lang = 'en' and not coalesce(is_repost, false) and not starts_with(coalesce(content, ''), 'RT')
