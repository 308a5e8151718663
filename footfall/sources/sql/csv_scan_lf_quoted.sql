SELECT * FROM uploaded_pageviews
