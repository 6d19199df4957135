-- Crawled pages with a news article URL.
select page_id, url from crawl_pages where regexp_matches(url, '/news/[0-9]+/')
