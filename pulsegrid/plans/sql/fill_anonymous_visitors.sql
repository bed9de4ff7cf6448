-- Cookie uid, or 'anon-' + md5 of the request id's decimal text.
SELECT request_id, coalesce(uid, 'anon-' || md5(CAST(request_id AS VARCHAR))) AS visitor
FROM page_requests
