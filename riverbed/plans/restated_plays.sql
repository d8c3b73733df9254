-- Plays written more than once with differing content: versions, first and last file and length.
SELECT sessionId, itemInSession, ts, count(DISTINCT {'f': log_file, 'l': line_no}) AS versions,
       arg_min({'f': log_file, 'len': length}, {'f': log_file, 'l': line_no}).f AS first_file,
       arg_min({'f': log_file, 'len': length}, {'f': log_file, 'l': line_no}).len AS first_length,
       arg_max({'f': log_file, 'len': length}, {'f': log_file, 'l': line_no}).f AS last_file,
       arg_max({'f': log_file, 'len': length}, {'f': log_file, 'l': line_no}).len AS last_length
FROM listen_log WHERE page = 'NextSong'
GROUP BY sessionId, itemInSession, ts
HAVING count(DISTINCT {'a': artist, 'b': auth, 'c': firstName, 'd': gender, 'e': lastName, 'f': length,
                       'g': level, 'h': location, 'i': method, 'j': page, 'k': registration, 'm': song,
                       'n': status, 'o': userAgent, 'p': userId}) > 1
