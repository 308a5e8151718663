SELECT * FROM uploaded_sessions
