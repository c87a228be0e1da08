SELECT url, replace(string_split(url, '/')[-1], '.zip', '.csv') AS member_name FROM registry_archives
