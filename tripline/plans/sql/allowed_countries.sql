-- The default allow-list.
SELECT unnest(['USA', 'Germany', 'Netherlands', 'India', 'Singapore', 'Egypt']) AS country
