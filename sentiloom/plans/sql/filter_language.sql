-- Feed rows tagged exactly 'en'.
select * from feed_posts where lang = 'en'
