SELECT line FROM archive_lines WHERE path <> 'stream/2017/07/01/final.json'
