"""Structured Streaming jobs that keep the stored tables current as raw rows arrive.

Each job reads its inputs with the file stream source, saves its progress in
checkpoints under a work folder, and stores every micro-batch once as a part
named by the batch id (a re-executed batch finds its part already committed).
A stopped job restarted on the same work folder therefore resumes where it
stopped and counts nothing twice.  The current result is a batch read of the
stored parts.
"""
