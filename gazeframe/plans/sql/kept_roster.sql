-- Both sites' kept participants.
SELECT 'tracked' AS site, * FROM tracked_roster
UNION ALL
SELECT 'coded' AS site, * FROM coded_roster
