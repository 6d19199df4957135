-- Rows of the greatest snapshot name.
select snapshot, code, title, text, category, summary, writer, time, tags, link from article_rows where snapshot = (select max(snapshot) from article_rows)
