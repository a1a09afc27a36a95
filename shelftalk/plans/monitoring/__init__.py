"""Jobs that monitor the crawl's fetch attempts and page contents."""
