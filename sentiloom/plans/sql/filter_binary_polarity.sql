-- Corpus rows labelled 0 or 4.
select * from corpus_train where sentiment in (0, 4)
